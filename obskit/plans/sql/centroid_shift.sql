-- Largest Euclidean move from 'regime_k8' to 'regime_k8_next', lowest cluster on a tie.
WITH o AS (SELECT DISTINCT cluster, longitude, latitude, elevation, max_temperature, min_temperature, precipitation, wind, relative_humidity FROM centroid_sets WHERE set_name = 'regime_k8'),
n AS (SELECT DISTINCT cluster, longitude, latitude, elevation, max_temperature, min_temperature, precipitation, wind, relative_humidity FROM centroid_sets WHERE set_name = 'regime_k8_next')
SELECT CAST(o.cluster AS INT) AS cluster, sqrt((n.longitude - o.longitude) * (n.longitude - o.longitude) + (n.latitude - o.latitude) * (n.latitude - o.latitude) + (n.elevation - o.elevation) * (n.elevation - o.elevation) + (n.max_temperature - o.max_temperature) * (n.max_temperature - o.max_temperature) + (n.min_temperature - o.min_temperature) * (n.min_temperature - o.min_temperature) + (n.precipitation - o.precipitation) * (n.precipitation - o.precipitation) + (n.wind - o.wind) * (n.wind - o.wind) + (n.relative_humidity - o.relative_humidity) * (n.relative_humidity - o.relative_humidity)) AS max_shift
FROM o JOIN n USING (cluster) ORDER BY max_shift DESC, cluster LIMIT 1
