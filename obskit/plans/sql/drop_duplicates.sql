-- Distinct data rows after -9999 and NaN become NULL (NULL equals NULL).
SELECT DISTINCT obs_date,
  CASE WHEN isnan(longitude) OR longitude = -9999 THEN NULL ELSE longitude END AS longitude,
  CASE WHEN isnan(latitude) OR latitude = -9999 THEN NULL ELSE latitude END AS latitude,
  CASE WHEN isnan(elevation) OR elevation = -9999 THEN NULL ELSE elevation END AS elevation,
  CASE WHEN isnan(max_temperature) OR max_temperature = -9999 THEN NULL ELSE max_temperature END AS max_temperature,
  CASE WHEN isnan(min_temperature) OR min_temperature = -9999 THEN NULL ELSE min_temperature END AS min_temperature,
  CASE WHEN isnan(precipitation) OR precipitation = -9999 THEN NULL ELSE precipitation END AS precipitation,
  CASE WHEN isnan(wind) OR wind = -9999 THEN NULL ELSE wind END AS wind,
  CASE WHEN isnan(relative_humidity) OR relative_humidity = -9999 THEN NULL ELSE relative_humidity END AS relative_humidity,
  CASE WHEN isnan(solar) OR solar = -9999 THEN NULL ELSE solar END AS solar
FROM observations
