-- Every notification record unchanged.
SELECT * FROM import_notices
