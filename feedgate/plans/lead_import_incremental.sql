-- Files imported one at a time in arrival order (set-based equivalent).
WITH lo AS ({lead_outcomes}),
c AS (
  SELECT *, row_number() OVER (PARTITION BY leadNumber ORDER BY received_at, feed_file, t_customerId ASC NULLS LAST, t_primaryContactId ASC NULLS LAST, leadName ASC NULLS LAST,
      t_dealSize ASC NULLS LAST, city ASC NULLS LAST, state ASC NULLS LAST, Country ASC NULLS LAST,
      PartyUsageCode ASC NULLS LAST, PartyRole ASC NULLS LAST, t_productGroupId ASC NULLS LAST,
      currCode ASC NULLS LAST, t_BudgetAmount ASC NULLS LAST, feed_file, line_no) AS frn
  FROM lo WHERE stage_outcome = 'candidate'
), firsts AS (SELECT leadNumber, feed_file AS first_file FROM c WHERE frn = 1),
labelled AS (
  SELECT c.feed_file, c.line_no, c.leadNumber, c.received_at,
    CASE WHEN c.frn = 1 THEN 'insert' WHEN c.feed_file = f.first_file THEN 'duplicate' ELSE 'update' END AS outcome
  FROM c JOIN firsts f USING (leadNumber)
  UNION ALL SELECT feed_file, line_no, leadNumber, received_at, stage_outcome FROM lo WHERE stage_outcome <> 'candidate'
)
SELECT feed_file, line_no, leadNumber, outcome,
  CASE WHEN outcome = 'insert' THEN CAST(row_number() OVER (PARTITION BY outcome = 'insert' ORDER BY received_at, feed_file, leadNumber) AS BIGINT) END AS lead_id
FROM labelled
