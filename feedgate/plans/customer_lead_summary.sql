-- Inserted leads and totals per customer.
WITH lo AS ({lead_outcomes})
SELECT t_customerId AS CUSTOMER_ID, CAST(count(*) AS BIGINT) AS n_leads, CAST(sum(t_dealSize) AS BIGINT) AS total_deal,
  CAST(sum(t_BudgetAmount) AS BIGINT) AS total_budget FROM lo WHERE outcome = 'insert' GROUP BY 1
