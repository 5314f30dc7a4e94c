-- Lead numbers whose update rows carry more than one version of the updated fields.
WITH lo AS ({lead_outcomes}),
u AS (
  SELECT *, row_number() OVER (PARTITION BY leadNumber ORDER BY t_customerId ASC NULLS LAST, t_primaryContactId ASC NULLS LAST,
      leadName ASC NULLS LAST, t_dealSize ASC NULLS LAST, city ASC NULLS LAST, state ASC NULLS LAST, Country ASC NULLS LAST,
      PartyUsageCode ASC NULLS LAST, PartyRole ASC NULLS LAST, t_productGroupId ASC NULLS LAST, currCode ASC NULLS LAST,
      t_BudgetAmount ASC NULLS LAST, feed_file, line_no) AS rk
  FROM lo WHERE stage_outcome = 'update'
)
SELECT leadNumber, CAST(count(*) AS BIGINT) AS n_update_rows,
  CAST(count(DISTINCT (t_customerId, t_primaryContactId, leadName, t_dealSize, city, state, t_BudgetAmount)) AS BIGINT) AS n_versions,
  max(feed_file) FILTER (WHERE rk = 1) AS winning_file, max(line_no) FILTER (WHERE rk = 1) AS winning_line
FROM u GROUP BY leadNumber
HAVING count(DISTINCT (t_customerId, t_primaryContactId, leadName, t_dealSize, city, state, t_BudgetAmount)) >= 2
