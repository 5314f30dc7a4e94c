-- FULL join of valid simple-feed rows to active recent party keys on customer.
WITH typed AS (
  SELECT f.*,
    CASE WHEN regexp_full_match(customerId, '[+-]?[0-9]+') THEN TRY_CAST(customerId AS BIGINT) END AS t_customerId,
    CASE WHEN regexp_full_match(primaryContactId, '[+-]?[0-9]+') THEN TRY_CAST(primaryContactId AS BIGINT) END AS t_primaryContactId,
    CASE WHEN regexp_full_match(dealSize, '[+-]?[0-9]+') THEN TRY_CAST(dealSize AS INTEGER) END AS t_dealSize
  FROM lead_feed f
), valid_parties AS (
  SELECT party_id FROM parties WHERE status = 'A' AND creation_date > TIMESTAMPTZ '2026-09-22 00:00:00+00'
), so AS (
  SELECT *, CASE
    WHEN (customerId IS NOT NULL AND t_customerId IS NULL) OR (primaryContactId IS NOT NULL AND t_primaryContactId IS NULL)
      OR (dealSize IS NOT NULL AND t_dealSize IS NULL) THEN 'malformed'
    WHEN leadNumber IS NULL THEN 'missing_lead_number'
    WHEN t_customerId IS NULL OR t_customerId NOT IN (SELECT party_id FROM valid_parties) THEN 'unknown_customer'
    ELSE 'loaded' END AS outcome
  FROM typed
)
, l AS (SELECT feed_file, line_no, leadNumber, t_customerId AS customerId FROM so
  WHERE outcome <> 'malformed' AND leadNumber IS NOT NULL)
SELECT l.feed_file, l.line_no, l.leadNumber, l.customerId, r.party_id
FROM l FULL JOIN valid_parties r ON l.customerId IS NOT DISTINCT FROM r.party_id
