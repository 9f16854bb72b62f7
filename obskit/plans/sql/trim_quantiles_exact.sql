-- Rows left after trimming max_temperature, min_temperature, precipitation, wind and
-- relative_humidity in turn to their exact discrete [1%, 99%] among the rows still left.
WITH t0 AS (
  SELECT source_file, line_no, obs_date,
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
b1 AS (
  SELECT quantile_disc(max_temperature, 0.01) AS lo, quantile_disc(max_temperature, 0.99) AS hi FROM t0 WHERE max_temperature IS NOT NULL),
t1 AS (SELECT t0.* FROM t0, b1 WHERE max_temperature BETWEEN b1.lo AND b1.hi),
b2 AS (
  SELECT quantile_disc(min_temperature, 0.01) AS lo, quantile_disc(min_temperature, 0.99) AS hi FROM t1 WHERE min_temperature IS NOT NULL),
t2 AS (SELECT t1.* FROM t1, b2 WHERE min_temperature BETWEEN b2.lo AND b2.hi),
b3 AS (
  SELECT quantile_disc(precipitation, 0.01) AS lo, quantile_disc(precipitation, 0.99) AS hi FROM t2 WHERE precipitation IS NOT NULL),
t3 AS (SELECT t2.* FROM t2, b3 WHERE precipitation BETWEEN b3.lo AND b3.hi),
b4 AS (
  SELECT quantile_disc(wind, 0.01) AS lo, quantile_disc(wind, 0.99) AS hi FROM t3 WHERE wind IS NOT NULL),
t4 AS (SELECT t3.* FROM t3, b4 WHERE wind BETWEEN b4.lo AND b4.hi),
b5 AS (
  SELECT quantile_disc(relative_humidity, 0.01) AS lo, quantile_disc(relative_humidity, 0.99) AS hi FROM t4 WHERE relative_humidity IS NOT NULL),
t5 AS (SELECT t4.* FROM t4, b5 WHERE relative_humidity BETWEEN b5.lo AND b5.hi)
SELECT * FROM t5
