-- Sentinel codes -9999, -999 and -99 become NULL in the eight features; everything else as stored.
SELECT source_file, line_no, obs_date,
  CASE WHEN longitude IN (-9999, -999, -99) THEN NULL ELSE longitude END AS longitude,
  CASE WHEN latitude IN (-9999, -999, -99) THEN NULL ELSE latitude END AS latitude,
  CASE WHEN elevation IN (-9999, -999, -99) THEN NULL ELSE elevation END AS elevation,
  CASE WHEN max_temperature IN (-9999, -999, -99) THEN NULL ELSE max_temperature END AS max_temperature,
  CASE WHEN min_temperature IN (-9999, -999, -99) THEN NULL ELSE min_temperature END AS min_temperature,
  CASE WHEN precipitation IN (-9999, -999, -99) THEN NULL ELSE precipitation END AS precipitation,
  CASE WHEN wind IN (-9999, -999, -99) THEN NULL ELSE wind END AS wind,
  CASE WHEN relative_humidity IN (-9999, -999, -99) THEN NULL ELSE relative_humidity END AS relative_humidity,
  solar
FROM observations
