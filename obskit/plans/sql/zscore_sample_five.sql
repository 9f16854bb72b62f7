-- Five weather columns with sample-std z-scores; 0 when the std is 0 or undefined.
WITH v AS (
  SELECT source_file, line_no,
    CASE WHEN isnan(max_temperature) OR max_temperature IN (-9999) THEN NULL ELSE max_temperature END AS max_temperature,
    CASE WHEN isnan(min_temperature) OR min_temperature IN (-9999) THEN NULL ELSE min_temperature END AS min_temperature,
    CASE WHEN isnan(precipitation) OR precipitation IN (-9999) THEN NULL ELSE precipitation END AS precipitation,
    CASE WHEN isnan(wind) OR wind IN (-9999) THEN NULL ELSE wind END AS wind,
    CASE WHEN isnan(relative_humidity) OR relative_humidity IN (-9999) THEN NULL ELSE relative_humidity END AS relative_humidity
  FROM observations),
s AS (SELECT avg(max_temperature) AS max_temperature_m, stddev_samp(max_temperature) AS max_temperature_s, avg(min_temperature) AS min_temperature_m, stddev_samp(min_temperature) AS min_temperature_s, avg(precipitation) AS precipitation_m, stddev_samp(precipitation) AS precipitation_s, avg(wind) AS wind_m, stddev_samp(wind) AS wind_s, avg(relative_humidity) AS relative_humidity_m, stddev_samp(relative_humidity) AS relative_humidity_s FROM v)
SELECT source_file, line_no, max_temperature, min_temperature, precipitation, wind, relative_humidity,
  CASE WHEN max_temperature IS NULL THEN NULL WHEN s.max_temperature_s IS NULL OR s.max_temperature_s = 0 OR isnan(s.max_temperature_s) THEN 0.0 ELSE (max_temperature - s.max_temperature_m) / s.max_temperature_s END AS max_temperature_z,
  CASE WHEN min_temperature IS NULL THEN NULL WHEN s.min_temperature_s IS NULL OR s.min_temperature_s = 0 OR isnan(s.min_temperature_s) THEN 0.0 ELSE (min_temperature - s.min_temperature_m) / s.min_temperature_s END AS min_temperature_z,
  CASE WHEN precipitation IS NULL THEN NULL WHEN s.precipitation_s IS NULL OR s.precipitation_s = 0 OR isnan(s.precipitation_s) THEN 0.0 ELSE (precipitation - s.precipitation_m) / s.precipitation_s END AS precipitation_z,
  CASE WHEN wind IS NULL THEN NULL WHEN s.wind_s IS NULL OR s.wind_s = 0 OR isnan(s.wind_s) THEN 0.0 ELSE (wind - s.wind_m) / s.wind_s END AS wind_z,
  CASE WHEN relative_humidity IS NULL THEN NULL WHEN s.relative_humidity_s IS NULL OR s.relative_humidity_s = 0 OR isnan(s.relative_humidity_s) THEN 0.0 ELSE (relative_humidity - s.relative_humidity_m) / s.relative_humidity_s END AS relative_humidity_z
FROM v, s
