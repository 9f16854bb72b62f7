-- Humidity as a fraction; percentage files clamped to [0, 100] and divided by 100.
WITH h AS (
  SELECT source_file, line_no,
         CASE WHEN isnan(relative_humidity) OR relative_humidity IN (-9999, -999, -99) THEN NULL
              ELSE relative_humidity END AS v
  FROM observations),
s AS (SELECT source_file, coalesce(quantile_cont(v, 0.99) > 1.5, false) AS is_percent FROM h GROUP BY source_file)
SELECT h.source_file, h.line_no,
       CASE WHEN s.is_percent THEN (CASE WHEN h.v < 0 THEN 0.0 WHEN h.v > 100 THEN 100.0 ELSE h.v END) / 100.0
            ELSE h.v END AS relative_humidity
FROM h JOIN s USING (source_file)
