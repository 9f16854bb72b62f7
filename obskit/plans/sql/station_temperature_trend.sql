WITH usable AS (
  SELECT source_file, line_no, obs_date,
         (greatest(least(max_temperature, 60), -50) + greatest(least(min_temperature, 60), -50)) / 2 AS value
  FROM observations
  WHERE obs_date IS NOT NULL AND NOT isnan(max_temperature) AND NOT isnan(min_temperature)
    AND max_temperature NOT IN (-9999, -999, -99) AND min_temperature NOT IN (-9999, -999, -99)
    AND max_temperature >= min_temperature
), days AS (
  SELECT source_file, obs_date, arg_max(value, line_no) AS value FROM usable GROUP BY source_file, obs_date
), months AS (
  SELECT source_file, year(obs_date) AS y, month(obs_date) AS m, avg(value) AS mean FROM days GROUP BY ALL
), seasons AS (
  SELECT source_file, m, avg(mean) AS usual FROM months GROUP BY source_file, m HAVING count(*) > 1
), anomalies AS (
  SELECT source_file, mean - usual AS anomaly, (y * 12 + m) / 120 AS decades FROM months JOIN seasons USING (source_file, m)
), trends AS (
  SELECT source_file, count(*) AS months, regr_slope(anomaly, decades) AS trend FROM anomalies GROUP BY source_file
)
SELECT source_file, coalesce(months, 0) AS months, trend
FROM (SELECT DISTINCT source_file FROM observations) LEFT JOIN trends USING (source_file)
