-- Offset range, redeliveries and missing offsets per topic partition.
SELECT topic, "partition", min("offset") AS min_offset, max("offset") AS max_offset, CAST(count(*) AS BIGINT) AS n_records,
  CAST(count(DISTINCT "offset") AS BIGINT) AS n_distinct, max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS n_missing
FROM import_notices GROUP BY 1, 2
