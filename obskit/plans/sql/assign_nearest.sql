-- Nearest 'regime_k8' centre of every complete feature row (ties to the lowest id).
WITH p AS (
  SELECT row_id, CAST(longitude AS DOUBLE) AS longitude, CAST(latitude AS DOUBLE) AS latitude, CAST(elevation AS DOUBLE) AS elevation, CAST(max_temperature AS DOUBLE) AS max_temperature, CAST(min_temperature AS DOUBLE) AS min_temperature, CAST(precipitation AS DOUBLE) AS precipitation, CAST(wind AS DOUBLE) AS wind, CAST(relative_humidity AS DOUBLE) AS relative_humidity
  FROM feature_rows WHERE longitude IS NOT NULL AND NOT isnan(longitude) AND latitude IS NOT NULL AND NOT isnan(latitude) AND elevation IS NOT NULL AND NOT isnan(elevation) AND max_temperature IS NOT NULL AND NOT isnan(max_temperature) AND min_temperature IS NOT NULL AND NOT isnan(min_temperature) AND precipitation IS NOT NULL AND NOT isnan(precipitation) AND wind IS NOT NULL AND NOT isnan(wind) AND relative_humidity IS NOT NULL AND NOT isnan(relative_humidity)),
c AS (SELECT DISTINCT cluster, longitude, latitude, elevation, max_temperature, min_temperature, precipitation, wind, relative_humidity FROM centroid_sets WHERE set_name = 'regime_k8'),
d AS (SELECT p.*, c.cluster, row_number() OVER (PARTITION BY p.row_id ORDER BY (p.longitude - c.longitude) * (p.longitude - c.longitude) + (p.latitude - c.latitude) * (p.latitude - c.latitude) + (p.elevation - c.elevation) * (p.elevation - c.elevation) + (p.max_temperature - c.max_temperature) * (p.max_temperature - c.max_temperature) + (p.min_temperature - c.min_temperature) * (p.min_temperature - c.min_temperature) + (p.precipitation - c.precipitation) * (p.precipitation - c.precipitation) + (p.wind - c.wind) * (p.wind - c.wind) + (p.relative_humidity - c.relative_humidity) * (p.relative_humidity - c.relative_humidity), c.cluster) AS rk FROM p, c),
l AS (SELECT * EXCLUDE (rk) FROM d WHERE rk = 1)
SELECT row_id, CAST(cluster AS INT) AS cluster FROM l
