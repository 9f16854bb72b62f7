-- Audit cleaning: -9999 and NaN to NULL, whole-row deduplication without the row identity,
-- max >= min, mean fill, sequential exact [1%, 99%] trims of five columns, midpoint and
-- sample-std z-scores of the five columns.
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
t5 AS (SELECT t4.* FROM t4, b5 WHERE relative_humidity BETWEEN b5.lo AND b5.hi),
f AS (SELECT *, (max_temperature + min_temperature) / 2.0 AS avg_temp FROM t5),
s AS (SELECT avg(max_temperature) AS max_temperature_m, stddev_samp(max_temperature) AS max_temperature_s, avg(min_temperature) AS min_temperature_m, stddev_samp(min_temperature) AS min_temperature_s, avg(precipitation) AS precipitation_m, stddev_samp(precipitation) AS precipitation_s, avg(wind) AS wind_m, stddev_samp(wind) AS wind_s, avg(relative_humidity) AS relative_humidity_m, stddev_samp(relative_humidity) AS relative_humidity_s FROM f)
SELECT f.obs_date, f.longitude, f.latitude, f.elevation, f.max_temperature, f.min_temperature, f.precipitation, f.wind, f.relative_humidity, f.solar, f.avg_temp,
  CASE WHEN max_temperature IS NULL THEN NULL WHEN s.max_temperature_s IS NULL OR s.max_temperature_s = 0 OR isnan(s.max_temperature_s) THEN 0.0 ELSE (max_temperature - s.max_temperature_m) / s.max_temperature_s END AS max_temperature_z,
  CASE WHEN min_temperature IS NULL THEN NULL WHEN s.min_temperature_s IS NULL OR s.min_temperature_s = 0 OR isnan(s.min_temperature_s) THEN 0.0 ELSE (min_temperature - s.min_temperature_m) / s.min_temperature_s END AS min_temperature_z,
  CASE WHEN precipitation IS NULL THEN NULL WHEN s.precipitation_s IS NULL OR s.precipitation_s = 0 OR isnan(s.precipitation_s) THEN 0.0 ELSE (precipitation - s.precipitation_m) / s.precipitation_s END AS precipitation_z,
  CASE WHEN wind IS NULL THEN NULL WHEN s.wind_s IS NULL OR s.wind_s = 0 OR isnan(s.wind_s) THEN 0.0 ELSE (wind - s.wind_m) / s.wind_s END AS wind_z,
  CASE WHEN relative_humidity IS NULL THEN NULL WHEN s.relative_humidity_s IS NULL OR s.relative_humidity_s = 0 OR isnan(s.relative_humidity_s) THEN 0.0 ELSE (relative_humidity - s.relative_humidity_m) / s.relative_humidity_s END AS relative_humidity_z
FROM f, s
