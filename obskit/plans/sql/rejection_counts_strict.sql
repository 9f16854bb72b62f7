-- Every observation row under its first failed strict rule, including the five-sigma filter.
WITH s AS (
  SELECT CASE WHEN isnan(longitude) OR longitude IN (-9999) THEN NULL ELSE longitude END AS longitude,
    CASE WHEN isnan(latitude) OR latitude IN (-9999) THEN NULL ELSE latitude END AS latitude,
    CASE WHEN isnan(elevation) OR elevation IN (-9999) THEN NULL ELSE elevation END AS elevation,
    CASE WHEN isnan(max_temperature) OR max_temperature IN (-9999) THEN NULL ELSE max_temperature END AS max_temperature,
    CASE WHEN isnan(min_temperature) OR min_temperature IN (-9999) THEN NULL ELSE min_temperature END AS min_temperature,
    CASE WHEN isnan(precipitation) OR precipitation IN (-9999) THEN NULL ELSE precipitation END AS precipitation,
    CASE WHEN isnan(wind) OR wind IN (-9999) THEN NULL ELSE wind END AS wind,
    CASE WHEN isnan(relative_humidity) OR relative_humidity IN (-9999) THEN NULL ELSE relative_humidity END AS relative_humidity
  FROM observations),
c AS (
  SELECT coalesce(min_temperature > max_temperature, false) AS inverted,
    CASE WHEN longitude < -180.0 THEN -180.0 WHEN longitude > 180.0 THEN 180.0 ELSE longitude END AS longitude,
    CASE WHEN latitude < -90.0 THEN -90.0 WHEN latitude > 90.0 THEN 90.0 ELSE latitude END AS latitude,
    elevation,
    CASE WHEN max_temperature < -50.0 THEN -50.0 WHEN max_temperature > 60.0 THEN 60.0 ELSE max_temperature END AS max_temperature,
    CASE WHEN min_temperature < -50.0 THEN -50.0 WHEN min_temperature > 60.0 THEN 60.0 ELSE min_temperature END AS min_temperature,
    ln(1 + CASE WHEN precipitation < 0 THEN 0.0 ELSE precipitation END) AS precipitation,
    ln(1 + CASE WHEN wind < 0 THEN 0.0 ELSE wind END) AS wind,
    CASE WHEN relative_humidity < 0 THEN 0.0 WHEN relative_humidity > 100 THEN 100.0 ELSE relative_humidity END AS relative_humidity
  FROM s),
t AS (SELECT *, NOT inverted AND longitude IS NOT NULL AND latitude IS NOT NULL AND elevation IS NOT NULL AND max_temperature IS NOT NULL AND min_temperature IS NOT NULL AND precipitation IS NOT NULL AND wind IS NOT NULL AND relative_humidity IS NOT NULL AS complete FROM c),
m AS (SELECT
    avg(CAST(longitude AS FLOAT)) AS longitude_m, greatest(stddev_pop(CAST(longitude AS FLOAT)), 1e-8) AS longitude_s,
    avg(CAST(latitude AS FLOAT)) AS latitude_m, greatest(stddev_pop(CAST(latitude AS FLOAT)), 1e-8) AS latitude_s,
    avg(CAST(elevation AS FLOAT)) AS elevation_m, greatest(stddev_pop(CAST(elevation AS FLOAT)), 1e-8) AS elevation_s,
    avg(CAST(max_temperature AS FLOAT)) AS max_temperature_m, greatest(stddev_pop(CAST(max_temperature AS FLOAT)), 1e-8) AS max_temperature_s,
    avg(CAST(min_temperature AS FLOAT)) AS min_temperature_m, greatest(stddev_pop(CAST(min_temperature AS FLOAT)), 1e-8) AS min_temperature_s,
    avg(CAST(precipitation AS FLOAT)) AS precipitation_m, greatest(stddev_pop(CAST(precipitation AS FLOAT)), 1e-8) AS precipitation_s,
    avg(CAST(wind AS FLOAT)) AS wind_m, greatest(stddev_pop(CAST(wind AS FLOAT)), 1e-8) AS wind_s,
    avg(CAST(relative_humidity AS FLOAT)) AS relative_humidity_m, greatest(stddev_pop(CAST(relative_humidity AS FLOAT)), 1e-8) AS relative_humidity_s
  FROM t WHERE complete),
r AS (SELECT CASE WHEN inverted THEN 'inverted_temperature' WHEN NOT complete THEN 'incomplete'
                  WHEN abs((CAST(longitude AS FLOAT) - m.longitude_m) / m.longitude_s) > 5 OR abs((CAST(latitude AS FLOAT) - m.latitude_m) / m.latitude_s) > 5 OR abs((CAST(elevation AS FLOAT) - m.elevation_m) / m.elevation_s) > 5 OR abs((CAST(max_temperature AS FLOAT) - m.max_temperature_m) / m.max_temperature_s) > 5 OR abs((CAST(min_temperature AS FLOAT) - m.min_temperature_m) / m.min_temperature_s) > 5 OR abs((CAST(precipitation AS FLOAT) - m.precipitation_m) / m.precipitation_s) > 5 OR abs((CAST(wind AS FLOAT) - m.wind_m) / m.wind_s) > 5 OR abs((CAST(relative_humidity AS FLOAT) - m.relative_humidity_m) / m.relative_humidity_s) > 5 THEN 'outlier_z' ELSE 'kept' END AS reason
      FROM t, m)
SELECT k.reason, count(r.reason)::BIGINT AS rows
FROM (VALUES ('inverted_temperature', 1), ('incomplete', 2), ('outlier_z', 3), ('kept', 4)) k(reason, o)
LEFT JOIN r USING (reason) GROUP BY k.reason, k.o ORDER BY k.o
