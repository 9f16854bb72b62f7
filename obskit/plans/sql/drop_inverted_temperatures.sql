-- All rows except those with both temperatures known and min > max.
SELECT source_file, line_no, max_temperature, min_temperature FROM observations
WHERE coalesce((CASE WHEN min_temperature = -9999 THEN NULL ELSE min_temperature END)
            <= (CASE WHEN max_temperature = -9999 THEN NULL ELSE max_temperature END), true)
