-- Per station file: rows, distinct lines, date range, late rows and humidity scale.
WITH o AS (SELECT * FROM observations),
r AS (
  SELECT source_file, obs_date,
         max(obs_date) OVER (PARTITION BY source_file ORDER BY line_no
                             RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
  FROM o),
l AS (SELECT source_file, count(*) FILTER (WHERE obs_date < prev_max)::BIGINT AS late_rows FROM r GROUP BY source_file),
h AS (
  SELECT source_file, coalesce(quantile_cont(CASE WHEN isnan(relative_humidity) OR relative_humidity IN (-9999, -999, -99)
                                                  THEN NULL ELSE relative_humidity END, 0.99) > 1.5, false) AS is_percent
  FROM o GROUP BY source_file)
SELECT source_file, count(*)::BIGINT AS rows, count(DISTINCT line_no)::BIGINT AS distinct_lines,
       min(obs_date) AS first_date, max(obs_date) AS last_date, l.late_rows, h.is_percent
FROM o JOIN l USING (source_file) JOIN h USING (source_file)
GROUP BY source_file, l.late_rows, h.is_percent
