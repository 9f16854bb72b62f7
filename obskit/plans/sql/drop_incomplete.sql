-- Rows whose eight features are all present (not NULL, NaN or a sentinel).
SELECT * FROM observations WHERE true
  AND longitude IS NOT NULL AND NOT isnan(longitude) AND longitude NOT IN (-9999, -999, -99)
  AND latitude IS NOT NULL AND NOT isnan(latitude) AND latitude NOT IN (-9999, -999, -99)
  AND elevation IS NOT NULL AND NOT isnan(elevation) AND elevation NOT IN (-9999, -999, -99)
  AND max_temperature IS NOT NULL AND NOT isnan(max_temperature) AND max_temperature NOT IN (-9999, -999, -99)
  AND min_temperature IS NOT NULL AND NOT isnan(min_temperature) AND min_temperature NOT IN (-9999, -999, -99)
  AND precipitation IS NOT NULL AND NOT isnan(precipitation) AND precipitation NOT IN (-9999, -999, -99)
  AND wind IS NOT NULL AND NOT isnan(wind) AND wind NOT IN (-9999, -999, -99)
  AND relative_humidity IS NOT NULL AND NOT isnan(relative_humidity) AND relative_humidity NOT IN (-9999, -999, -99)
