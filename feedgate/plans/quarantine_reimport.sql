-- Leads refused for an unknown key, imported again with the complete party master.
WITH first_run AS ({lead_outcomes}),
second_run AS (
  WITH lead_feed AS (
    SELECT feed_file, line_no, received_at, leadNumber, customerId, primaryContactId, leadName, dealSize, city, state, Country,
      PartyUsageCode, PartyRole, productGroupId, currCode, BudgetAmount, outcome AS first_outcome
    FROM first_run WHERE outcome IN ('unknown_customer', 'unknown_contact', 'unknown_product')
  ), parties AS (
    SELECT * FROM party_master
  ), existing_leads AS (
    SELECT lead_number, creation_date FROM main.existing_leads
    UNION ALL SELECT leadNumber, TIMESTAMPTZ '2026-12-31 00:00:00+00' FROM first_run WHERE outcome = 'insert'
  )
  SELECT * FROM ({lead_outcomes})
)
SELECT feed_file, line_no, leadNumber, first_outcome, outcome,
  CAST(lead_id + (SELECT coalesce(max(lead_id), 0) FROM first_run) AS BIGINT) AS lead_id
FROM second_run
