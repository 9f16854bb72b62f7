WITH once AS (
  SELECT DISTINCT source_file, line_no, obs_date, longitude, latitude, max_temperature, min_temperature FROM observations
), pairs AS (
  SELECT source_file, longitude, latitude, row_number() OVER (PARTITION BY source_file ORDER BY count(*) DESC, longitude, latitude) AS place
  FROM once WHERE longitude BETWEEN -180 AND 360 AND latitude BETWEEN -90 AND 90 GROUP BY source_file, longitude, latitude
), stations AS (
  SELECT source_file, round((longitude + 360) % 360, 9) AS lon, latitude AS lat FROM pairs WHERE place = 1
), readings AS (
  SELECT source_file, line_no, obs_date, 'max_temperature' AS feature, max_temperature AS value FROM once
  UNION ALL
  SELECT source_file, line_no, obs_date, 'min_temperature', min_temperature FROM once
), usable AS (
  SELECT *, coalesce(NOT isnan(value) AND value NOT IN (-9999, -999, -99), false) AS present
  FROM readings JOIN stations USING (source_file) WHERE obs_date IS NOT NULL
), donors AS (
  SELECT source_file, obs_date, feature, any_value(lon) AS lon, any_value(lat) AS lat, arg_max(value, line_no) AS value
  FROM usable WHERE present GROUP BY source_file, obs_date, feature
), candidates AS (
  SELECT m.source_file, m.line_no, m.feature, d.value, d.source_file AS donor_file,
         2 * 6371 * asin(sqrt(least(1, sin(radians(m.lat - d.lat) / 2) ** 2
           + cos(radians(m.lat)) * cos(radians(d.lat)) * sin(radians(m.lon - d.lon) / 2) ** 2))) AS distance_km
  FROM usable m JOIN donors d ON m.obs_date = d.obs_date AND m.feature = d.feature AND m.source_file <> d.source_file
  WHERE NOT m.present
)
SELECT source_file, line_no, feature, value, donor_file, distance_km FROM candidates
QUALIFY row_number() OVER (PARTITION BY source_file, line_no, feature ORDER BY round(distance_km, 6), donor_file) = 1
