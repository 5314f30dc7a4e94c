-- Rows loaded by the simple lead import, numbered in the order of the eight typed fields.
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
SELECT leadNumber AS LEAD_NUMBER, t_customerId AS CUSTOMER_ID, t_primaryContactId AS PRIMARY_CONTACT_ID,
  leadName AS LEAD_NAME, t_dealSize AS DEAL_SIZE, city, state,
  CAST(row_number() OVER (ORDER BY leadNumber ASC NULLS LAST, t_customerId ASC NULLS LAST, t_primaryContactId ASC NULLS LAST,
    leadName ASC NULLS LAST, t_dealSize ASC NULLS LAST, city ASC NULLS LAST, state ASC NULLS LAST, Country ASC NULLS LAST) AS BIGINT) AS LEAD_ID,
  TIMESTAMPTZ '2006-01-01 00:00:00+00' AS CREATION_DATE, TIMESTAMPTZ '2006-01-01 00:00:00+00' AS LAST_UPDATE_DATE,
  'GS' AS CREATED_BY, 'GS' AS LAST_UPDATED_BY
FROM so WHERE outcome = 'loaded'
