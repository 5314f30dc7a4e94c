-- Outcome of every lead_feed row under the full import's rules (DuckDB).
-- One output row per feed row, with the typed fields and lead_id of inserts.
WITH typed AS (
  SELECT f.*,
    CASE WHEN regexp_full_match(customerId, '[+-]?[0-9]+') THEN TRY_CAST(customerId AS BIGINT) END AS t_customerId,
    CASE WHEN regexp_full_match(primaryContactId, '[+-]?[0-9]+') THEN TRY_CAST(primaryContactId AS BIGINT) END AS t_primaryContactId,
    CASE WHEN regexp_full_match(productGroupId, '[+-]?[0-9]+') THEN TRY_CAST(productGroupId AS BIGINT) END AS t_productGroupId,
    CASE WHEN regexp_full_match(dealSize, '[+-]?[0-9]+') THEN TRY_CAST(dealSize AS INTEGER) END AS t_dealSize,
    CASE WHEN regexp_full_match(BudgetAmount, '[+-]?[0-9]+') THEN TRY_CAST(BudgetAmount AS INTEGER) END AS t_BudgetAmount
  FROM lead_feed f
),
valid_parties AS (
  SELECT party_id FROM parties
  WHERE status = 'A' AND creation_date > TIMESTAMPTZ '2026-09-22 00:00:00+00'
),
us_groups AS (SELECT DISTINCT prod_group_id FROM product_groups WHERE language = 'US'),
recent_leads AS (
  SELECT DISTINCT lead_number FROM existing_leads
  WHERE creation_date > TIMESTAMPTZ '2026-09-22 00:00:00+00'
),
screened AS (
  SELECT *,
    CASE
      WHEN (customerId IS NOT NULL AND t_customerId IS NULL)
        OR (primaryContactId IS NOT NULL AND t_primaryContactId IS NULL)
        OR (productGroupId IS NOT NULL AND t_productGroupId IS NULL)
        OR (dealSize IS NOT NULL AND t_dealSize IS NULL)
        OR (BudgetAmount IS NOT NULL AND t_BudgetAmount IS NULL) THEN 'malformed'
      WHEN leadNumber IS NULL OR t_customerId IS NULL OR t_primaryContactId IS NULL
        OR leadName IS NULL OR PartyUsageCode IS NULL THEN 'missing_required'
      WHEN t_productGroupId IS NULL THEN 'missing_product'
      WHEN t_customerId NOT IN (SELECT party_id FROM valid_parties) THEN 'unknown_customer'
      WHEN t_primaryContactId NOT IN (SELECT party_id FROM valid_parties) THEN 'unknown_contact'
      WHEN t_productGroupId NOT IN (SELECT prod_group_id FROM us_groups) THEN 'unknown_product'
      WHEN leadNumber IN (SELECT lead_number FROM recent_leads) THEN 'update'
      ELSE 'candidate'
    END AS stage_outcome
  FROM typed
),
ranked AS (
  SELECT *,
    row_number() OVER (
      PARTITION BY stage_outcome, leadNumber
      ORDER BY t_customerId ASC NULLS LAST, t_primaryContactId ASC NULLS LAST, leadName ASC NULLS LAST,
               t_dealSize ASC NULLS LAST, city ASC NULLS LAST, state ASC NULLS LAST, Country ASC NULLS LAST,
               PartyUsageCode ASC NULLS LAST, PartyRole ASC NULLS LAST, t_productGroupId ASC NULLS LAST,
               currCode ASC NULLS LAST, t_BudgetAmount ASC NULLS LAST, feed_file, line_no
    ) AS rn
  FROM screened
),
labelled AS (
  SELECT *,
    CASE WHEN stage_outcome = 'candidate' THEN CASE WHEN rn = 1 THEN 'insert' ELSE 'duplicate' END
         ELSE stage_outcome END AS outcome
  FROM ranked
)
SELECT *,
  CASE WHEN outcome = 'insert'
       THEN row_number() OVER (PARTITION BY outcome = 'insert' ORDER BY leadNumber) END AS lead_id
FROM labelled
