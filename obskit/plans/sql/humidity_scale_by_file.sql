-- Per file: present humidity values, their interpolated 0.99 quantile, percentage flag.
WITH h AS (
  SELECT source_file,
         CASE WHEN isnan(relative_humidity) OR relative_humidity IN (-9999, -999, -99) THEN NULL
              ELSE relative_humidity END AS v
  FROM observations)
SELECT source_file, count(v) AS n_values, quantile_cont(v, 0.99) AS p99,
       coalesce(quantile_cont(v, 0.99) > 1.5, false) AS is_percent
FROM h GROUP BY source_file
