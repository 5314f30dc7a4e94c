-- Outcome of every feed row when keys are checked against the complete party master.
WITH parties AS (SELECT * FROM party_master),
lo AS ({lead_outcomes})
SELECT feed_file, line_no, leadNumber, outcome, lead_id FROM lo
