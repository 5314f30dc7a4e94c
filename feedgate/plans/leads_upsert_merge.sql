-- The leads target after one import: recent existing leads updated, new leads appended.
WITH lo AS ({lead_outcomes}),
win AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY leadNumber ORDER BY t_customerId ASC NULLS LAST, t_primaryContactId ASC NULLS LAST, leadName ASC NULLS LAST,
      t_dealSize ASC NULLS LAST, city ASC NULLS LAST, state ASC NULLS LAST, Country ASC NULLS LAST,
      PartyUsageCode ASC NULLS LAST, PartyRole ASC NULLS LAST, t_productGroupId ASC NULLS LAST,
      currCode ASC NULLS LAST, t_BudgetAmount ASC NULLS LAST, feed_file, line_no) AS wrn
                 FROM lo WHERE stage_outcome = 'update') WHERE wrn = 1
), mx AS (SELECT max(lead_id) AS m FROM existing_leads)
SELECT e.lead_id, e.lead_number,
  CASE WHEN w.leadNumber IS NOT NULL THEN w.t_customerId ELSE e.customer_id END AS customer_id,
  CASE WHEN w.leadNumber IS NOT NULL THEN w.t_primaryContactId ELSE e.primary_contact_id END AS primary_contact_id,
  CASE WHEN w.leadNumber IS NOT NULL THEN w.leadName ELSE e.lead_name END AS lead_name,
  CASE WHEN w.leadNumber IS NOT NULL THEN w.t_dealSize ELSE e.deal_size END AS deal_size,
  CASE WHEN w.leadNumber IS NOT NULL THEN w.city ELSE e.city END AS city,
  CASE WHEN w.leadNumber IS NOT NULL THEN w.state ELSE e.state END AS state,
  CASE WHEN w.leadNumber IS NOT NULL THEN w.t_BudgetAmount ELSE e.budget_amount END AS budget_amount,
  e.creation_date,
  CASE WHEN w.leadNumber IS NOT NULL THEN TIMESTAMPTZ '2006-01-01 00:00:00+00' ELSE e.last_update_date END AS last_update_date,
  e.created_by,
  CASE WHEN w.leadNumber IS NOT NULL THEN 'GS1' ELSE e.last_updated_by END AS last_updated_by
FROM existing_leads e LEFT JOIN win w
  ON w.leadNumber = e.lead_number AND e.creation_date > TIMESTAMPTZ '2026-09-22 00:00:00+00'
UNION ALL
SELECT CAST(lo.lead_id + mx.m AS BIGINT), lo.leadNumber, lo.t_customerId, lo.t_primaryContactId, lo.leadName, lo.t_dealSize,
  lo.city, lo.state, lo.t_BudgetAmount, TIMESTAMPTZ '2006-01-01 00:00:00+00', TIMESTAMPTZ '2006-01-01 00:00:00+00', 'GS1', 'GS1'
FROM lo, mx WHERE lo.outcome = 'insert'
