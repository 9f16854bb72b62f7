-- Mean silhouette (squared Euclidean) of the 'regime_k4' labelling, by all pairs.
WITH p AS (
  SELECT row_id, CAST(longitude AS DOUBLE) AS longitude, CAST(latitude AS DOUBLE) AS latitude, CAST(elevation AS DOUBLE) AS elevation, CAST(max_temperature AS DOUBLE) AS max_temperature, CAST(min_temperature AS DOUBLE) AS min_temperature, CAST(precipitation AS DOUBLE) AS precipitation, CAST(wind AS DOUBLE) AS wind, CAST(relative_humidity AS DOUBLE) AS relative_humidity
  FROM feature_rows WHERE longitude IS NOT NULL AND NOT isnan(longitude) AND latitude IS NOT NULL AND NOT isnan(latitude) AND elevation IS NOT NULL AND NOT isnan(elevation) AND max_temperature IS NOT NULL AND NOT isnan(max_temperature) AND min_temperature IS NOT NULL AND NOT isnan(min_temperature) AND precipitation IS NOT NULL AND NOT isnan(precipitation) AND wind IS NOT NULL AND NOT isnan(wind) AND relative_humidity IS NOT NULL AND NOT isnan(relative_humidity)),
c AS (SELECT DISTINCT cluster, longitude, latitude, elevation, max_temperature, min_temperature, precipitation, wind, relative_humidity FROM centroid_sets WHERE set_name = 'regime_k4'),
d AS (SELECT p.*, c.cluster, row_number() OVER (PARTITION BY p.row_id ORDER BY (p.longitude - c.longitude) * (p.longitude - c.longitude) + (p.latitude - c.latitude) * (p.latitude - c.latitude) + (p.elevation - c.elevation) * (p.elevation - c.elevation) + (p.max_temperature - c.max_temperature) * (p.max_temperature - c.max_temperature) + (p.min_temperature - c.min_temperature) * (p.min_temperature - c.min_temperature) + (p.precipitation - c.precipitation) * (p.precipitation - c.precipitation) + (p.wind - c.wind) * (p.wind - c.wind) + (p.relative_humidity - c.relative_humidity) * (p.relative_humidity - c.relative_humidity), c.cluster) AS rk FROM p, c),
l AS (SELECT * EXCLUDE (rk) FROM d WHERE rk = 1),
sz AS (SELECT cluster, count(*) AS n FROM l GROUP BY cluster),
pd AS (SELECT a.row_id, a.cluster AS own, b.cluster AS other, sum((a.longitude - b.longitude) * (a.longitude - b.longitude) + (a.latitude - b.latitude) * (a.latitude - b.latitude) + (a.elevation - b.elevation) * (a.elevation - b.elevation) + (a.max_temperature - b.max_temperature) * (a.max_temperature - b.max_temperature) + (a.min_temperature - b.min_temperature) * (a.min_temperature - b.min_temperature) + (a.precipitation - b.precipitation) * (a.precipitation - b.precipitation) + (a.wind - b.wind) * (a.wind - b.wind) + (a.relative_humidity - b.relative_humidity) * (a.relative_humidity - b.relative_humidity)) AS s
       FROM l a, l b WHERE a.row_id <> b.row_id GROUP BY a.row_id, a.cluster, b.cluster),
m AS (SELECT pd.row_id, pd.own, pd.other, pd.s / CASE WHEN pd.own = pd.other THEN sz.n - 1 ELSE sz.n END AS md
      FROM pd JOIN sz ON sz.cluster = pd.other),
ab AS (SELECT l.row_id, so.n AS own_n,
              max(CASE WHEN m.own = m.other THEN m.md END) AS a,
              min(CASE WHEN m.own <> m.other THEN m.md END) AS b
       FROM l JOIN sz so ON so.cluster = l.cluster LEFT JOIN m ON m.row_id = l.row_id
       GROUP BY l.row_id, so.n),
s AS (SELECT CASE WHEN own_n <= 1 OR a = b THEN 0.0 ELSE (b - a) / greatest(a, b) END AS s FROM ab)
SELECT CASE WHEN (SELECT count(*) FROM sz) < 2 THEN NULL ELSE avg(s) END AS silhouette,
       CAST((SELECT count(*) FROM sz) AS INT) AS clusters FROM s
