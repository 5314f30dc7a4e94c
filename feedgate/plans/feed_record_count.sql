-- Rows, distinct lines and last line per lead file.
SELECT feed_file, CAST(count(*) AS BIGINT) AS n_records, CAST(count(DISTINCT line_no) AS BIGINT) AS n_lines, max(line_no) AS last_line
FROM lead_feed GROUP BY feed_file
