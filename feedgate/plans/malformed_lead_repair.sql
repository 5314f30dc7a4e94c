-- Outcome of every malformed row of the first import after its numbers were read as written.
WITH first AS ({lead_outcomes}),
given AS (SELECT max(lead_id) AS top FROM first),
texts AS (
  SELECT feed_file, line_no, received_at, leadNumber, leadName, city, state, Country, PartyUsageCode, PartyRole, currCode,
    [customerId, primaryContactId, productGroupId, dealSize, BudgetAmount] AS v FROM first WHERE outcome = 'malformed'
), values_read AS (
  SELECT *, [CASE WHEN regexp_full_match(regexp_replace(x, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g'), '[+-]?\$?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.0+)?')
    THEN regexp_replace(regexp_replace(x, '\.0+[\s\v\x{85}\p{Z}]*$', ''), '[^0-9+-]', '', 'g') ELSE x END FOR x IN v] AS r FROM texts
), lead_feed AS (
  SELECT *, r[1] AS customerId, r[2] AS primaryContactId, r[3] AS productGroupId, r[4] AS dealSize, r[5] AS BudgetAmount FROM values_read
), stored AS (SELECT lead_number, creation_date FROM existing_leads),
second AS (
  WITH existing_leads AS (SELECT * FROM stored UNION ALL SELECT leadNumber, TIMESTAMPTZ '2026-12-31 00:00:00+00' FROM first WHERE outcome = 'insert')
  SELECT * FROM ({lead_outcomes})
)
SELECT feed_file, line_no, leadNumber, outcome, CAST(lead_id + coalesce(top, 0) AS BIGINT) AS lead_id FROM second, given
