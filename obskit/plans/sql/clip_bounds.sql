-- Features clamped to physical bounds; NULL and NaN unchanged.
SELECT source_file, line_no,
  CASE WHEN isnan(longitude) THEN longitude WHEN longitude < -180 THEN -180.0 WHEN longitude > 180 THEN 180.0 ELSE longitude END AS longitude,
  CASE WHEN isnan(latitude) THEN latitude WHEN latitude < -90 THEN -90.0 WHEN latitude > 90 THEN 90.0 ELSE latitude END AS latitude,
  elevation,
  CASE WHEN isnan(max_temperature) THEN max_temperature WHEN max_temperature < -50 THEN -50.0 WHEN max_temperature > 60 THEN 60.0 ELSE max_temperature END AS max_temperature,
  CASE WHEN isnan(min_temperature) THEN min_temperature WHEN min_temperature < -50 THEN -50.0 WHEN min_temperature > 60 THEN 60.0 ELSE min_temperature END AS min_temperature,
  CASE WHEN isnan(precipitation) THEN precipitation WHEN precipitation < 0 THEN 0.0 ELSE precipitation END AS precipitation,
  CASE WHEN isnan(wind) THEN wind WHEN wind < 0 THEN 0.0 ELSE wind END AS wind,
  relative_humidity
FROM observations
