-- Types of the columns of every uploaded file, and over all files.
WITH lines AS (
  SELECT file_name, unnest(l) AS line, generate_subscripts(l, 1) AS line_no
  FROM (SELECT *, string_split_regex(content, '\r\n|\r|\n') AS l FROM lead_files)
), records AS (
  SELECT file_name, regexp_extract_all(',' || line, ',("[^"]*"|[^,]*)', 1) AS fields
  FROM (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS k FROM lines WHERE regexp_matches(line, '\S')) WHERE k > 1
), vals AS (
  SELECT file_name, unnest([nullif(CASE WHEN x LIKE '"%"' THEN x[2:-2] ELSE x END, '') FOR x IN fields]) AS v, generate_subscripts(fields, 1) AS i
  FROM records WHERE len(fields) = 13
), names AS (
  SELECT unnest(['leadNumber', 'customerId', 'primaryContactId', 'leadName', 'dealSize', 'city', 'state', 'Country', 'PartyUsageCode', 'PartyRole', 'productGroupId', 'currCode', 'BudgetAmount']) AS field,
    unnest(range(1, 14)) AS i
), counted AS (
  SELECT f.file_name, n.field, count(v) AS n_values,
    count(*) FILTER (regexp_full_match(v, '[+-]?[0-9]+') AND TRY_CAST(v AS INTEGER) IS NOT NULL) AS n_small,
    count(*) FILTER (regexp_full_match(v, '[+-]?[0-9]+') AND TRY_CAST(v AS BIGINT) IS NOT NULL) AS n_integers,
    count(*) FILTER (regexp_full_match(v, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS n_numbers
  FROM lead_files f CROSS JOIN names n LEFT JOIN vals ON vals.file_name = f.file_name AND vals.i = n.i
  GROUP BY f.file_name, n.field
), overall AS (
  SELECT field, sum(n_values) AS v, sum(n_small) AS s, sum(n_integers) AS i, sum(n_numbers) AS n FROM counted GROUP BY field
)
SELECT file_name, field,
  CASE WHEN n_values = 0 THEN NULL WHEN n_small = n_values THEN 'int' WHEN n_integers = n_values THEN 'bigint' WHEN n_numbers = n_values THEN 'double' ELSE 'string' END AS file_type,
  CASE WHEN v = 0 THEN NULL WHEN s = v THEN 'int' WHEN i = v THEN 'bigint' WHEN n = v THEN 'double' ELSE 'string' END AS feed_type,
  n_values, n_integers, n_numbers
FROM counted JOIN overall USING (field)
