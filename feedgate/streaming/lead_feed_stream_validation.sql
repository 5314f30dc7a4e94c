-- Outcome of each lead row before key checks.
WITH lo AS ({lead_outcomes})
SELECT feed_file, line_no, leadNumber,
  CASE WHEN stage_outcome IN ('malformed', 'missing_required', 'missing_product') THEN stage_outcome ELSE 'valid' END AS outcome FROM lo
