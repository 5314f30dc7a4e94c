-- Rows past every key check: update or insert.
WITH lo AS ({lead_outcomes})
SELECT feed_file, line_no, leadNumber, CASE WHEN stage_outcome = 'update' THEN 'update' ELSE 'insert' END AS split
FROM lo WHERE stage_outcome IN ('update', 'candidate')
