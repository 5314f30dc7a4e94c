-- Outcome and lead_id of every lead_feed row under the full import.
WITH lo AS ({lead_outcomes})
SELECT feed_file, line_no, leadNumber, outcome, CAST(lead_id AS BIGINT) AS lead_id FROM lo
