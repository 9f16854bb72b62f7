-- Mean fill report over the features and solar, -9999 and NaN counting as NULL.
WITH n AS (SELECT
  CASE WHEN isnan(longitude) OR longitude = -9999 THEN NULL ELSE longitude END AS longitude,
  CASE WHEN isnan(latitude) OR latitude = -9999 THEN NULL ELSE latitude END AS latitude,
  CASE WHEN isnan(elevation) OR elevation = -9999 THEN NULL ELSE elevation END AS elevation,
  CASE WHEN isnan(max_temperature) OR max_temperature = -9999 THEN NULL ELSE max_temperature END AS max_temperature,
  CASE WHEN isnan(min_temperature) OR min_temperature = -9999 THEN NULL ELSE min_temperature END AS min_temperature,
  CASE WHEN isnan(precipitation) OR precipitation = -9999 THEN NULL ELSE precipitation END AS precipitation,
  CASE WHEN isnan(wind) OR wind = -9999 THEN NULL ELSE wind END AS wind,
  CASE WHEN isnan(relative_humidity) OR relative_humidity = -9999 THEN NULL ELSE relative_humidity END AS relative_humidity,
  CASE WHEN isnan(solar) OR solar = -9999 THEN NULL ELSE solar END AS solar
FROM observations)
SELECT 'longitude' AS "column", count(*) FILTER (WHERE longitude IS NULL)::BIGINT AS nulls_filled, avg(longitude) AS fill_mean FROM n HAVING count(*) FILTER (WHERE longitude IS NULL) > 0 AND count(longitude) > 0
UNION ALL
SELECT 'latitude' AS "column", count(*) FILTER (WHERE latitude IS NULL)::BIGINT AS nulls_filled, avg(latitude) AS fill_mean FROM n HAVING count(*) FILTER (WHERE latitude IS NULL) > 0 AND count(latitude) > 0
UNION ALL
SELECT 'elevation' AS "column", count(*) FILTER (WHERE elevation IS NULL)::BIGINT AS nulls_filled, avg(elevation) AS fill_mean FROM n HAVING count(*) FILTER (WHERE elevation IS NULL) > 0 AND count(elevation) > 0
UNION ALL
SELECT 'max_temperature' AS "column", count(*) FILTER (WHERE max_temperature IS NULL)::BIGINT AS nulls_filled, avg(max_temperature) AS fill_mean FROM n HAVING count(*) FILTER (WHERE max_temperature IS NULL) > 0 AND count(max_temperature) > 0
UNION ALL
SELECT 'min_temperature' AS "column", count(*) FILTER (WHERE min_temperature IS NULL)::BIGINT AS nulls_filled, avg(min_temperature) AS fill_mean FROM n HAVING count(*) FILTER (WHERE min_temperature IS NULL) > 0 AND count(min_temperature) > 0
UNION ALL
SELECT 'precipitation' AS "column", count(*) FILTER (WHERE precipitation IS NULL)::BIGINT AS nulls_filled, avg(precipitation) AS fill_mean FROM n HAVING count(*) FILTER (WHERE precipitation IS NULL) > 0 AND count(precipitation) > 0
UNION ALL
SELECT 'wind' AS "column", count(*) FILTER (WHERE wind IS NULL)::BIGINT AS nulls_filled, avg(wind) AS fill_mean FROM n HAVING count(*) FILTER (WHERE wind IS NULL) > 0 AND count(wind) > 0
UNION ALL
SELECT 'relative_humidity' AS "column", count(*) FILTER (WHERE relative_humidity IS NULL)::BIGINT AS nulls_filled, avg(relative_humidity) AS fill_mean FROM n HAVING count(*) FILTER (WHERE relative_humidity IS NULL) > 0 AND count(relative_humidity) > 0
UNION ALL
SELECT 'solar' AS "column", count(*) FILTER (WHERE solar IS NULL)::BIGINT AS nulls_filled, avg(solar) AS fill_mean FROM n HAVING count(*) FILTER (WHERE solar IS NULL) > 0 AND count(solar) > 0
