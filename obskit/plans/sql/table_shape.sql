-- Row and column count of the observation table.
SELECT count(*)::BIGINT AS row_count,
  (SELECT count(*) FROM information_schema.columns WHERE table_name = 'observations')::INT AS column_count
FROM observations
