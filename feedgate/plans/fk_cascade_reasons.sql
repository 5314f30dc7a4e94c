-- First failing key check of each complete row.
WITH lo AS ({lead_outcomes})
SELECT feed_file, line_no, leadNumber,
  CASE WHEN stage_outcome LIKE 'unknown_%' THEN stage_outcome END AS reason FROM lo WHERE stage_outcome NOT IN ('malformed', 'missing_required', 'missing_product')
