-- Features and solar standardised with the saved statistics; NaN gives NULL.
SELECT o.source_file, o.line_no,
  CASE WHEN isnan(o.longitude) THEN NULL ELSE (o.longitude - (SELECT mean FROM stored_stats WHERE feature = 'longitude')) / (SELECT std FROM stored_stats WHERE feature = 'longitude') END AS longitude,
  CASE WHEN isnan(o.latitude) THEN NULL ELSE (o.latitude - (SELECT mean FROM stored_stats WHERE feature = 'latitude')) / (SELECT std FROM stored_stats WHERE feature = 'latitude') END AS latitude,
  CASE WHEN isnan(o.elevation) THEN NULL ELSE (o.elevation - (SELECT mean FROM stored_stats WHERE feature = 'elevation')) / (SELECT std FROM stored_stats WHERE feature = 'elevation') END AS elevation,
  CASE WHEN isnan(o.max_temperature) THEN NULL ELSE (o.max_temperature - (SELECT mean FROM stored_stats WHERE feature = 'max_temperature')) / (SELECT std FROM stored_stats WHERE feature = 'max_temperature') END AS max_temperature,
  CASE WHEN isnan(o.min_temperature) THEN NULL ELSE (o.min_temperature - (SELECT mean FROM stored_stats WHERE feature = 'min_temperature')) / (SELECT std FROM stored_stats WHERE feature = 'min_temperature') END AS min_temperature,
  CASE WHEN isnan(o.precipitation) THEN NULL ELSE (o.precipitation - (SELECT mean FROM stored_stats WHERE feature = 'precipitation')) / (SELECT std FROM stored_stats WHERE feature = 'precipitation') END AS precipitation,
  CASE WHEN isnan(o.wind) THEN NULL ELSE (o.wind - (SELECT mean FROM stored_stats WHERE feature = 'wind')) / (SELECT std FROM stored_stats WHERE feature = 'wind') END AS wind,
  CASE WHEN isnan(o.relative_humidity) THEN NULL ELSE (o.relative_humidity - (SELECT mean FROM stored_stats WHERE feature = 'relative_humidity')) / (SELECT std FROM stored_stats WHERE feature = 'relative_humidity') END AS relative_humidity,
  CASE WHEN isnan(o.solar) THEN NULL ELSE (o.solar - (SELECT mean FROM stored_stats WHERE feature = 'solar')) / (SELECT std FROM stored_stats WHERE feature = 'solar') END AS solar
FROM observations o
