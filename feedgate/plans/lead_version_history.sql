-- Every state in which a valid lead was sent, with the time for which it held.
WITH lo AS ({lead_outcomes}), sent AS (
  SELECT leadNumber, received_at, t_customerId AS customerId, t_primaryContactId AS primaryContactId, leadName, t_dealSize AS dealSize, city, state, Country, PartyUsageCode, PartyRole, t_productGroupId AS productGroupId, currCode, t_BudgetAmount AS BudgetAmount,
    row_number() OVER (PARTITION BY leadNumber, received_at ORDER BY feed_file DESC, t_customerId ASC NULLS LAST, t_primaryContactId ASC NULLS LAST, leadName ASC NULLS LAST, t_dealSize ASC NULLS LAST, city ASC NULLS LAST, state ASC NULLS LAST, Country ASC NULLS LAST, PartyUsageCode ASC NULLS LAST, PartyRole ASC NULLS LAST, t_productGroupId ASC NULLS LAST, currCode ASC NULLS LAST, t_BudgetAmount ASC NULLS LAST) AS k
  FROM lo WHERE stage_outcome IN ('update', 'candidate')
), states AS (
  SELECT * EXCLUDE (k), row(customerId, primaryContactId, leadName, dealSize, city, state, Country, PartyUsageCode, PartyRole, productGroupId, currCode, BudgetAmount) AS v FROM sent WHERE k = 1
), opened AS (
  SELECT * FROM (SELECT *, lag(v) OVER (PARTITION BY leadNumber ORDER BY received_at) AS p, row_number() OVER (PARTITION BY leadNumber ORDER BY received_at) AS i FROM states)
  WHERE i = 1 OR v IS DISTINCT FROM p
)
SELECT leadNumber, CAST(row_number() OVER w AS INTEGER) AS version, received_at AS valid_from, lead(received_at) OVER w AS valid_to,
  customerId, primaryContactId, leadName, dealSize, city, state, Country, PartyUsageCode, PartyRole, productGroupId, currCode, BudgetAmount
FROM opened WINDOW w AS (PARTITION BY leadNumber ORDER BY received_at)
