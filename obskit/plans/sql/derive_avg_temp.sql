-- Midpoint of the two temperatures (-9999 counts as unknown).
SELECT source_file, line_no, max_temperature, min_temperature,
  ((CASE WHEN max_temperature = -9999 THEN NULL ELSE max_temperature END)
 + (CASE WHEN min_temperature = -9999 THEN NULL ELSE min_temperature END)) / 2.0 AS avg_temp
FROM observations
