WITH days AS (
  SELECT source_file, obs_date, arg_max(greatest(least(max_temperature, 60), -50), line_no) AS value
  FROM observations
  WHERE obs_date IS NOT NULL AND max_temperature IS NOT NULL AND NOT isnan(max_temperature)
    AND max_temperature NOT IN (-9999, -999, -99)
  GROUP BY source_file, obs_date
), shares AS (
  SELECT *, count(*) OVER (PARTITION BY source_file ORDER BY value RANGE UNBOUNDED PRECEDING) AS at_most,
         count(*) OVER (PARTITION BY source_file) AS n
  FROM days
), thresholds AS (
  SELECT source_file, min(value) AS threshold FROM shares WHERE 10 * at_most >= 9 * n GROUP BY source_file
), hot AS (
  SELECT d.*, t.threshold, lag(obs_date) OVER (PARTITION BY d.source_file ORDER BY obs_date) AS before
  FROM days d JOIN thresholds t USING (source_file) WHERE value > threshold
), runs AS (
  SELECT *, sum(CASE WHEN before = obs_date - 1 THEN 0 ELSE 1 END) OVER (PARTITION BY source_file ORDER BY obs_date) AS run
  FROM hot
)
SELECT source_file, min(obs_date) AS first_day, max(obs_date) AS last_day, count(*)::INT AS days,
       max(value) AS peak, any_value(threshold) AS threshold
FROM runs GROUP BY source_file, run HAVING count(*) >= 3
