-- Complete feature rows, at most 200,000 by smallest (hash, row_id).
SELECT row_id, longitude, latitude, elevation, max_temperature, min_temperature, precipitation, wind, relative_humidity FROM feature_rows WHERE longitude IS NOT NULL AND NOT isnan(longitude) AND latitude IS NOT NULL AND NOT isnan(latitude) AND elevation IS NOT NULL AND NOT isnan(elevation) AND max_temperature IS NOT NULL AND NOT isnan(max_temperature) AND min_temperature IS NOT NULL AND NOT isnan(min_temperature) AND precipitation IS NOT NULL AND NOT isnan(precipitation) AND wind IS NOT NULL AND NOT isnan(wind) AND relative_humidity IS NOT NULL AND NOT isnan(relative_humidity)
QUALIFY row_number() OVER (ORDER BY (('0x' || substr(md5('42:' || CAST(row_id AS VARCHAR)), 1, 8))::BIGINT), row_id) <= 200000
