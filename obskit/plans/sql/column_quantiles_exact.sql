-- Exact interpolated and discrete percentiles per feature over usable values.
WITH v AS (
  SELECT CASE WHEN isnan(longitude) OR longitude IN (-9999, -999, -99) THEN NULL ELSE longitude END AS longitude,
    CASE WHEN isnan(latitude) OR latitude IN (-9999, -999, -99) THEN NULL ELSE latitude END AS latitude,
    CASE WHEN isnan(elevation) OR elevation IN (-9999, -999, -99) THEN NULL ELSE elevation END AS elevation,
    CASE WHEN isnan(max_temperature) OR max_temperature IN (-9999, -999, -99) THEN NULL ELSE max_temperature END AS max_temperature,
    CASE WHEN isnan(min_temperature) OR min_temperature IN (-9999, -999, -99) THEN NULL ELSE min_temperature END AS min_temperature,
    CASE WHEN isnan(precipitation) OR precipitation IN (-9999, -999, -99) THEN NULL ELSE precipitation END AS precipitation,
    CASE WHEN isnan(wind) OR wind IN (-9999, -999, -99) THEN NULL ELSE wind END AS wind,
    CASE WHEN isnan(relative_humidity) OR relative_humidity IN (-9999, -999, -99) THEN NULL ELSE relative_humidity END AS relative_humidity
  FROM observations)
SELECT 'longitude' AS feature, count(longitude)::BIGINT AS n, quantile_cont(longitude, 0.01) AS p01, quantile_cont(longitude, 0.5) AS p50, quantile_cont(longitude, 0.99) AS p99, quantile_disc(longitude, 0.01) AS d01, quantile_disc(longitude, 0.99) AS d99 FROM v
UNION ALL
SELECT 'latitude' AS feature, count(latitude)::BIGINT AS n, quantile_cont(latitude, 0.01) AS p01, quantile_cont(latitude, 0.5) AS p50, quantile_cont(latitude, 0.99) AS p99, quantile_disc(latitude, 0.01) AS d01, quantile_disc(latitude, 0.99) AS d99 FROM v
UNION ALL
SELECT 'elevation' AS feature, count(elevation)::BIGINT AS n, quantile_cont(elevation, 0.01) AS p01, quantile_cont(elevation, 0.5) AS p50, quantile_cont(elevation, 0.99) AS p99, quantile_disc(elevation, 0.01) AS d01, quantile_disc(elevation, 0.99) AS d99 FROM v
UNION ALL
SELECT 'max_temperature' AS feature, count(max_temperature)::BIGINT AS n, quantile_cont(max_temperature, 0.01) AS p01, quantile_cont(max_temperature, 0.5) AS p50, quantile_cont(max_temperature, 0.99) AS p99, quantile_disc(max_temperature, 0.01) AS d01, quantile_disc(max_temperature, 0.99) AS d99 FROM v
UNION ALL
SELECT 'min_temperature' AS feature, count(min_temperature)::BIGINT AS n, quantile_cont(min_temperature, 0.01) AS p01, quantile_cont(min_temperature, 0.5) AS p50, quantile_cont(min_temperature, 0.99) AS p99, quantile_disc(min_temperature, 0.01) AS d01, quantile_disc(min_temperature, 0.99) AS d99 FROM v
UNION ALL
SELECT 'precipitation' AS feature, count(precipitation)::BIGINT AS n, quantile_cont(precipitation, 0.01) AS p01, quantile_cont(precipitation, 0.5) AS p50, quantile_cont(precipitation, 0.99) AS p99, quantile_disc(precipitation, 0.01) AS d01, quantile_disc(precipitation, 0.99) AS d99 FROM v
UNION ALL
SELECT 'wind' AS feature, count(wind)::BIGINT AS n, quantile_cont(wind, 0.01) AS p01, quantile_cont(wind, 0.5) AS p50, quantile_cont(wind, 0.99) AS p99, quantile_disc(wind, 0.01) AS d01, quantile_disc(wind, 0.99) AS d99 FROM v
UNION ALL
SELECT 'relative_humidity' AS feature, count(relative_humidity)::BIGINT AS n, quantile_cont(relative_humidity, 0.01) AS p01, quantile_cont(relative_humidity, 0.5) AS p50, quantile_cont(relative_humidity, 0.99) AS p99, quantile_disc(relative_humidity, 0.01) AS d01, quantile_disc(relative_humidity, 0.99) AS d99 FROM v
