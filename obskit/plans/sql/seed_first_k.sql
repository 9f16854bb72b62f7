-- The first six valid points of the first point file, as clusters 0 to 5.
WITH c AS (
  SELECT file_path, line_no, t, f,
         CASE WHEN t = '' THEN 'blank'
              WHEN regexp_matches(t, '^[A-Za-z]') THEN 'header'
              WHEN len(f) <> 8 THEN 'field_count'
              WHEN list_bool_or(list_transform(f, lambda x: regexp_matches(lower(x), '^[+-]?(nan|inf|infinity)$'))) THEN 'not_finite'
              WHEN NOT list_bool_and(list_transform(f, lambda x: regexp_matches(x, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'))) THEN 'unparsable'
              ELSE 'ok' END AS reason
  FROM (SELECT file_path, line_no, t,
               list_transform(string_split(t, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS f
        FROM (SELECT file_path, line_no, regexp_replace(line, '^\s+|\s+$', '', 'g') AS t FROM point_lines))),
first AS (SELECT min(file_path) AS fp FROM point_lines)
SELECT CAST(row_number() OVER (ORDER BY line_no) - 1 AS INT) AS cluster, file_path, line_no, CAST(f[1] AS DOUBLE) AS longitude, CAST(f[2] AS DOUBLE) AS latitude, CAST(f[3] AS DOUBLE) AS elevation, CAST(f[4] AS DOUBLE) AS max_temperature, CAST(f[5] AS DOUBLE) AS min_temperature, CAST(f[6] AS DOUBLE) AS precipitation, CAST(f[7] AS DOUBLE) AS wind, CAST(f[8] AS DOUBLE) AS relative_humidity
FROM c, first WHERE reason = 'ok' AND file_path = first.fp
ORDER BY line_no LIMIT 6
