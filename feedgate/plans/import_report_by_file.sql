-- Feed rows per source file and outcome of the full lead import.
WITH lo AS ({lead_outcomes})
SELECT feed_file, outcome, CAST(count(*) AS BIGINT) AS n FROM lo GROUP BY feed_file, outcome
