-- Surviving insert candidate per lead number.
WITH lo AS ({lead_outcomes})
SELECT leadNumber, feed_file, line_no FROM lo WHERE outcome = 'insert'
