-- Insert candidates other than the survivor of their lead number.
WITH lo AS ({lead_outcomes})
SELECT feed_file, line_no, leadNumber FROM lo WHERE outcome = 'duplicate'
