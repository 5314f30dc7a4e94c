-- Outcome of every record of the uploaded CSV files, with its line and the text of bad ones.
WITH lines AS (
  SELECT file_name, received_at, unnest(l) AS line, generate_subscripts(l, 1) AS line_no
  FROM (SELECT *, string_split_regex(content, '\r\n|\r|\n') AS l FROM lead_files)
), records AS (
  SELECT *, regexp_extract_all(',' || line, ',("[^"]*"|[^,]*)', 1) AS fields
  FROM (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS k FROM lines WHERE regexp_matches(line, '\S')) WHERE k > 1
), split AS (
  SELECT *, [nullif(CASE WHEN x LIKE '"%"' THEN x[2:-2] ELSE x END, '') FOR x IN fields] AS v FROM records
), lead_feed AS (
  SELECT file_name AS feed_file, line_no, received_at, line, v[1] AS leadNumber,
    CASE WHEN len(v) = 13 THEN v[2] ELSE 'wrong number of fields' END AS customerId, v[3] AS primaryContactId, v[4] AS leadName, v[5] AS dealSize,
    v[6] AS city, v[7] AS state, v[8] AS Country, v[9] AS PartyUsageCode, v[10] AS PartyRole, v[11] AS productGroupId, v[12] AS currCode, v[13] AS BudgetAmount
  FROM split
), lo AS ({lead_outcomes})
SELECT feed_file AS file_name, CAST(line_no AS BIGINT) AS line_no, CASE WHEN outcome <> 'malformed' THEN leadNumber END AS leadNumber,
  outcome, lead_id, CASE WHEN outcome = 'malformed' THEN line END AS raw_line
FROM lo
