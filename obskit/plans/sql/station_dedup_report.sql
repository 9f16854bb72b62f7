-- Lines are counted once; of the dated lines of a file, one a day stands.
WITH lines AS (
  SELECT DISTINCT source_file, line_no, obs_date FROM observations
), standing AS (
  SELECT source_file, count(*) AS lines,
         count(*) FILTER (obs_date IS NULL) + count(DISTINCT obs_date) AS rows_left
  FROM lines GROUP BY source_file
), delivered AS (
  SELECT source_file, count(*) AS "rows" FROM observations GROUP BY source_file
)
SELECT source_file, "rows", "rows" - lines AS copies_removed, lines - rows_left AS corrections_removed, rows_left
FROM delivered JOIN standing USING (source_file)
