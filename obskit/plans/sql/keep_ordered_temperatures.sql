-- Rows with both temperatures known (-9999 is unknown) and max >= min.
SELECT source_file, line_no, max_temperature, min_temperature FROM observations
WHERE (CASE WHEN max_temperature = -9999 THEN NULL ELSE max_temperature END)
   >= (CASE WHEN min_temperature = -9999 THEN NULL ELSE min_temperature END)
