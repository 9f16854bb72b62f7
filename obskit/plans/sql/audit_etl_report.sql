-- Audit trail of the audit cleaning: one row per filled column, then one per trimmed column.
WITH n AS (
  SELECT DISTINCT obs_date,
    CASE WHEN isnan(longitude) OR longitude IN (-9999) THEN NULL ELSE longitude END AS longitude,
    CASE WHEN isnan(latitude) OR latitude IN (-9999) THEN NULL ELSE latitude END AS latitude,
    CASE WHEN isnan(elevation) OR elevation IN (-9999) THEN NULL ELSE elevation END AS elevation,
    CASE WHEN isnan(max_temperature) OR max_temperature IN (-9999) THEN NULL ELSE max_temperature END AS max_temperature,
    CASE WHEN isnan(min_temperature) OR min_temperature IN (-9999) THEN NULL ELSE min_temperature END AS min_temperature,
    CASE WHEN isnan(precipitation) OR precipitation IN (-9999) THEN NULL ELSE precipitation END AS precipitation,
    CASE WHEN isnan(wind) OR wind IN (-9999) THEN NULL ELSE wind END AS wind,
    CASE WHEN isnan(relative_humidity) OR relative_humidity IN (-9999) THEN NULL ELSE relative_humidity END AS relative_humidity,
    CASE WHEN isnan(solar) OR solar IN (-9999) THEN NULL ELSE solar END AS solar
  FROM observations),
o AS (SELECT * FROM n WHERE max_temperature >= min_temperature),
m AS (SELECT avg(longitude) AS longitude_m, avg(latitude) AS latitude_m, avg(elevation) AS elevation_m, avg(max_temperature) AS max_temperature_m, avg(min_temperature) AS min_temperature_m, avg(precipitation) AS precipitation_m, avg(wind) AS wind_m, avg(relative_humidity) AS relative_humidity_m, avg(solar) AS solar_m FROM o),
t0 AS (SELECT obs_date, coalesce(longitude, m.longitude_m) AS longitude, coalesce(latitude, m.latitude_m) AS latitude, coalesce(elevation, m.elevation_m) AS elevation, coalesce(max_temperature, m.max_temperature_m) AS max_temperature, coalesce(min_temperature, m.min_temperature_m) AS min_temperature, coalesce(precipitation, m.precipitation_m) AS precipitation, coalesce(wind, m.wind_m) AS wind, coalesce(relative_humidity, m.relative_humidity_m) AS relative_humidity, coalesce(solar, m.solar_m) AS solar FROM o, m),
b1 AS (SELECT quantile_disc(max_temperature, 0.01) AS lo, quantile_disc(max_temperature, 0.99) AS hi, count(*) AS n_before FROM t0),
t1 AS (SELECT t0.* FROM t0, b1 WHERE max_temperature BETWEEN b1.lo AND b1.hi),
b2 AS (SELECT quantile_disc(min_temperature, 0.01) AS lo, quantile_disc(min_temperature, 0.99) AS hi, count(*) AS n_before FROM t1),
t2 AS (SELECT t1.* FROM t1, b2 WHERE min_temperature BETWEEN b2.lo AND b2.hi),
b3 AS (SELECT quantile_disc(precipitation, 0.01) AS lo, quantile_disc(precipitation, 0.99) AS hi, count(*) AS n_before FROM t2),
t3 AS (SELECT t2.* FROM t2, b3 WHERE precipitation BETWEEN b3.lo AND b3.hi),
b4 AS (SELECT quantile_disc(wind, 0.01) AS lo, quantile_disc(wind, 0.99) AS hi, count(*) AS n_before FROM t3),
t4 AS (SELECT t3.* FROM t3, b4 WHERE wind BETWEEN b4.lo AND b4.hi),
b5 AS (SELECT quantile_disc(relative_humidity, 0.01) AS lo, quantile_disc(relative_humidity, 0.99) AS hi, count(*) AS n_before FROM t4),
t5 AS (SELECT t4.* FROM t4, b5 WHERE relative_humidity BETWEEN b5.lo AND b5.hi)
SELECT 'fill_missing' AS step, 'longitude' AS "column", count(*) FILTER (WHERE longitude IS NULL)::BIGINT AS affected_values, avg(longitude) AS fill_mean, NULL::DOUBLE AS q_low, NULL::DOUBLE AS q_high FROM o HAVING count(*) FILTER (WHERE longitude IS NULL) > 0 AND count(longitude) > 0
UNION ALL
SELECT 'fill_missing' AS step, 'latitude' AS "column", count(*) FILTER (WHERE latitude IS NULL)::BIGINT AS affected_values, avg(latitude) AS fill_mean, NULL::DOUBLE AS q_low, NULL::DOUBLE AS q_high FROM o HAVING count(*) FILTER (WHERE latitude IS NULL) > 0 AND count(latitude) > 0
UNION ALL
SELECT 'fill_missing' AS step, 'elevation' AS "column", count(*) FILTER (WHERE elevation IS NULL)::BIGINT AS affected_values, avg(elevation) AS fill_mean, NULL::DOUBLE AS q_low, NULL::DOUBLE AS q_high FROM o HAVING count(*) FILTER (WHERE elevation IS NULL) > 0 AND count(elevation) > 0
UNION ALL
SELECT 'fill_missing' AS step, 'max_temperature' AS "column", count(*) FILTER (WHERE max_temperature IS NULL)::BIGINT AS affected_values, avg(max_temperature) AS fill_mean, NULL::DOUBLE AS q_low, NULL::DOUBLE AS q_high FROM o HAVING count(*) FILTER (WHERE max_temperature IS NULL) > 0 AND count(max_temperature) > 0
UNION ALL
SELECT 'fill_missing' AS step, 'min_temperature' AS "column", count(*) FILTER (WHERE min_temperature IS NULL)::BIGINT AS affected_values, avg(min_temperature) AS fill_mean, NULL::DOUBLE AS q_low, NULL::DOUBLE AS q_high FROM o HAVING count(*) FILTER (WHERE min_temperature IS NULL) > 0 AND count(min_temperature) > 0
UNION ALL
SELECT 'fill_missing' AS step, 'precipitation' AS "column", count(*) FILTER (WHERE precipitation IS NULL)::BIGINT AS affected_values, avg(precipitation) AS fill_mean, NULL::DOUBLE AS q_low, NULL::DOUBLE AS q_high FROM o HAVING count(*) FILTER (WHERE precipitation IS NULL) > 0 AND count(precipitation) > 0
UNION ALL
SELECT 'fill_missing' AS step, 'wind' AS "column", count(*) FILTER (WHERE wind IS NULL)::BIGINT AS affected_values, avg(wind) AS fill_mean, NULL::DOUBLE AS q_low, NULL::DOUBLE AS q_high FROM o HAVING count(*) FILTER (WHERE wind IS NULL) > 0 AND count(wind) > 0
UNION ALL
SELECT 'fill_missing' AS step, 'relative_humidity' AS "column", count(*) FILTER (WHERE relative_humidity IS NULL)::BIGINT AS affected_values, avg(relative_humidity) AS fill_mean, NULL::DOUBLE AS q_low, NULL::DOUBLE AS q_high FROM o HAVING count(*) FILTER (WHERE relative_humidity IS NULL) > 0 AND count(relative_humidity) > 0
UNION ALL
SELECT 'fill_missing' AS step, 'solar' AS "column", count(*) FILTER (WHERE solar IS NULL)::BIGINT AS affected_values, avg(solar) AS fill_mean, NULL::DOUBLE AS q_low, NULL::DOUBLE AS q_high FROM o HAVING count(*) FILTER (WHERE solar IS NULL) > 0 AND count(solar) > 0
UNION ALL
SELECT 'outlier_filter', 'max_temperature', (b1.n_before - (SELECT count(*) FROM t1))::BIGINT, NULL::DOUBLE, b1.lo, b1.hi FROM b1
UNION ALL
SELECT 'outlier_filter', 'min_temperature', (b2.n_before - (SELECT count(*) FROM t2))::BIGINT, NULL::DOUBLE, b2.lo, b2.hi FROM b2
UNION ALL
SELECT 'outlier_filter', 'precipitation', (b3.n_before - (SELECT count(*) FROM t3))::BIGINT, NULL::DOUBLE, b3.lo, b3.hi FROM b3
UNION ALL
SELECT 'outlier_filter', 'wind', (b4.n_before - (SELECT count(*) FROM t4))::BIGINT, NULL::DOUBLE, b4.lo, b4.hi FROM b4
UNION ALL
SELECT 'outlier_filter', 'relative_humidity', (b5.n_before - (SELECT count(*) FROM t5))::BIGINT, NULL::DOUBLE, b5.lo, b5.hi FROM b5
