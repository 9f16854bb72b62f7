-- Complete rows whose eight |z| under the saved statistics are all at most 5.
SELECT * FROM observations
WHERE longitude IS NOT NULL AND NOT isnan(longitude)
  AND abs((longitude - (SELECT mean FROM stored_stats WHERE feature = 'longitude')) / (SELECT std FROM stored_stats WHERE feature = 'longitude')) <= 5
  AND latitude IS NOT NULL AND NOT isnan(latitude)
  AND abs((latitude - (SELECT mean FROM stored_stats WHERE feature = 'latitude')) / (SELECT std FROM stored_stats WHERE feature = 'latitude')) <= 5 AND elevation IS NOT NULL AND NOT isnan(elevation)
  AND abs((elevation - (SELECT mean FROM stored_stats WHERE feature = 'elevation')) / (SELECT std FROM stored_stats WHERE feature = 'elevation')) <= 5 AND max_temperature IS NOT NULL AND NOT isnan(max_temperature)
  AND abs((max_temperature - (SELECT mean FROM stored_stats WHERE feature = 'max_temperature')) / (SELECT std FROM stored_stats WHERE feature = 'max_temperature')) <= 5 AND min_temperature IS NOT NULL AND NOT isnan(min_temperature)
  AND abs((min_temperature - (SELECT mean FROM stored_stats WHERE feature = 'min_temperature')) / (SELECT std FROM stored_stats WHERE feature = 'min_temperature')) <= 5 AND precipitation IS NOT NULL AND NOT isnan(precipitation)
  AND abs((precipitation - (SELECT mean FROM stored_stats WHERE feature = 'precipitation')) / (SELECT std FROM stored_stats WHERE feature = 'precipitation')) <= 5 AND wind IS NOT NULL AND NOT isnan(wind)
  AND abs((wind - (SELECT mean FROM stored_stats WHERE feature = 'wind')) / (SELECT std FROM stored_stats WHERE feature = 'wind')) <= 5 AND relative_humidity IS NOT NULL AND NOT isnan(relative_humidity)
  AND abs((relative_humidity - (SELECT mean FROM stored_stats WHERE feature = 'relative_humidity')) / (SELECT std FROM stored_stats WHERE feature = 'relative_humidity')) <= 5
