-- First 20 rows per reject reason by file and line.
WITH lo AS ({lead_outcomes})
, r AS (SELECT outcome AS reason, feed_file, line_no, leadNumber,
  row_number() OVER (PARTITION BY outcome ORDER BY feed_file, line_no) AS rk FROM lo
  WHERE outcome IN ('malformed', 'missing_required', 'missing_product', 'unknown_customer', 'unknown_contact', 'unknown_product', 'duplicate'))
SELECT reason, CAST(rk AS INTEGER) AS rank, feed_file, line_no, leadNumber FROM r WHERE rk <= 20
