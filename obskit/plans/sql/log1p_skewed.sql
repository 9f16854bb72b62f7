-- ln(1 + max(x, 0)) for precipitation and wind.
SELECT source_file, line_no,
  ln(1 + CASE WHEN precipitation < 0 THEN 0.0 ELSE precipitation END) AS precipitation,
  ln(1 + CASE WHEN wind < 0 THEN 0.0 ELSE wind END) AS wind
FROM observations
