-- Lead numbers sent in more than one file.
SELECT leadNumber, CAST(count(DISTINCT feed_file) AS BIGINT) AS n_files, CAST(count(*) AS BIGINT) AS n_rows, min(feed_file) AS first_file
FROM lead_feed WHERE leadNumber IS NOT NULL GROUP BY leadNumber HAVING count(DISTINCT feed_file) >= 2
