-- Point-file lines per first failed rule.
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
        FROM (SELECT file_path, line_no, regexp_replace(line, '^\s+|\s+$', '', 'g') AS t FROM point_lines)))
SELECT reason, count(*)::BIGINT AS lines FROM c GROUP BY reason
