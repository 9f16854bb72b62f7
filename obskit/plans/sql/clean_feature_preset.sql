-- Feature cleaning of observations: three sentinels and NaN to NULL, per-file humidity scale,
-- clamps, ln(1 + x) for precipitation and wind, complete rows, float.
WITH s AS (
  SELECT source_file, line_no,
    CASE WHEN isnan(longitude) OR longitude IN (-9999, -999, -99) THEN NULL ELSE longitude END AS longitude,
    CASE WHEN isnan(latitude) OR latitude IN (-9999, -999, -99) THEN NULL ELSE latitude END AS latitude,
    CASE WHEN isnan(elevation) OR elevation IN (-9999, -999, -99) THEN NULL ELSE elevation END AS elevation,
    CASE WHEN isnan(max_temperature) OR max_temperature IN (-9999, -999, -99) THEN NULL ELSE max_temperature END AS max_temperature,
    CASE WHEN isnan(min_temperature) OR min_temperature IN (-9999, -999, -99) THEN NULL ELSE min_temperature END AS min_temperature,
    CASE WHEN isnan(precipitation) OR precipitation IN (-9999, -999, -99) THEN NULL ELSE precipitation END AS precipitation,
    CASE WHEN isnan(wind) OR wind IN (-9999, -999, -99) THEN NULL ELSE wind END AS wind,
    CASE WHEN isnan(relative_humidity) OR relative_humidity IN (-9999, -999, -99) THEN NULL ELSE relative_humidity END AS relative_humidity
  FROM observations),
f AS (SELECT source_file, coalesce(quantile_cont(relative_humidity, 0.99) > 1.5, false) AS is_percent
      FROM s GROUP BY source_file),
c AS (
  SELECT s.source_file, s.line_no,
    CASE WHEN longitude < -180.0 THEN -180.0 WHEN longitude > 180.0 THEN 180.0 ELSE longitude END AS longitude,
    CASE WHEN latitude < -90.0 THEN -90.0 WHEN latitude > 90.0 THEN 90.0 ELSE latitude END AS latitude,
    elevation,
    CASE WHEN max_temperature < -50.0 THEN -50.0 WHEN max_temperature > 60.0 THEN 60.0 ELSE max_temperature END AS max_temperature,
    CASE WHEN min_temperature < -50.0 THEN -50.0 WHEN min_temperature > 60.0 THEN 60.0 ELSE min_temperature END AS min_temperature,
    ln(1 + CASE WHEN precipitation < 0 THEN 0.0 ELSE precipitation END) AS precipitation,
    ln(1 + CASE WHEN wind < 0 THEN 0.0 ELSE wind END) AS wind,
    CASE WHEN f.is_percent THEN (CASE WHEN relative_humidity < 0 THEN 0.0 WHEN relative_humidity > 100 THEN 100.0 ELSE relative_humidity END) / 100.0 ELSE relative_humidity END AS relative_humidity
  FROM s JOIN f USING (source_file))
SELECT source_file, line_no, CAST(longitude AS FLOAT) AS longitude, CAST(latitude AS FLOAT) AS latitude, CAST(elevation AS FLOAT) AS elevation, CAST(max_temperature AS FLOAT) AS max_temperature, CAST(min_temperature AS FLOAT) AS min_temperature, CAST(precipitation AS FLOAT) AS precipitation, CAST(wind AS FLOAT) AS wind, CAST(relative_humidity AS FLOAT) AS relative_humidity
FROM c WHERE longitude IS NOT NULL AND latitude IS NOT NULL AND elevation IS NOT NULL AND max_temperature IS NOT NULL AND min_temperature IS NOT NULL AND precipitation IS NOT NULL AND wind IS NOT NULL AND relative_humidity IS NOT NULL
