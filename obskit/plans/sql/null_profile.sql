-- Missing values per column: NULL, and in double columns also NaN or -9999.
SELECT 0 AS position, 'source_file' AS "column", count(*) FILTER (WHERE source_file IS NULL)::BIGINT AS null_count FROM observations UNION ALL
SELECT 1 AS position, 'line_no' AS "column", count(*) FILTER (WHERE line_no IS NULL)::BIGINT AS null_count FROM observations UNION ALL
SELECT 2 AS position, 'obs_date' AS "column", count(*) FILTER (WHERE obs_date IS NULL)::BIGINT AS null_count FROM observations UNION ALL
SELECT 3, 'longitude', count(*) FILTER (WHERE longitude IS NULL OR isnan(longitude) OR longitude = -9999)::BIGINT FROM observations UNION ALL
SELECT 4, 'latitude', count(*) FILTER (WHERE latitude IS NULL OR isnan(latitude) OR latitude = -9999)::BIGINT FROM observations UNION ALL
SELECT 5, 'elevation', count(*) FILTER (WHERE elevation IS NULL OR isnan(elevation) OR elevation = -9999)::BIGINT FROM observations UNION ALL
SELECT 6, 'max_temperature', count(*) FILTER (WHERE max_temperature IS NULL OR isnan(max_temperature) OR max_temperature = -9999)::BIGINT FROM observations UNION ALL
SELECT 7, 'min_temperature', count(*) FILTER (WHERE min_temperature IS NULL OR isnan(min_temperature) OR min_temperature = -9999)::BIGINT FROM observations UNION ALL
SELECT 8, 'precipitation', count(*) FILTER (WHERE precipitation IS NULL OR isnan(precipitation) OR precipitation = -9999)::BIGINT FROM observations UNION ALL
SELECT 9, 'wind', count(*) FILTER (WHERE wind IS NULL OR isnan(wind) OR wind = -9999)::BIGINT FROM observations UNION ALL
SELECT 10, 'relative_humidity', count(*) FILTER (WHERE relative_humidity IS NULL OR isnan(relative_humidity) OR relative_humidity = -9999)::BIGINT FROM observations UNION ALL
SELECT 11, 'solar', count(*) FILTER (WHERE solar IS NULL OR isnan(solar) OR solar = -9999)::BIGINT FROM observations
