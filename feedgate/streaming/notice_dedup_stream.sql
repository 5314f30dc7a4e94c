-- One record per topic, partition and offset.
SELECT DISTINCT ON (topic, "partition", "offset") * FROM import_notices
