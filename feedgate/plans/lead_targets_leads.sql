-- Parent rows loaded into the leads target.
WITH lo AS ({lead_outcomes})
SELECT CAST(lead_id AS BIGINT) AS LEAD_ID, leadNumber AS LEAD_NUMBER, t_customerId AS CUSTOMER_ID,
  t_primaryContactId AS PRIMARY_CONTACT_ID, leadName AS LEAD_NAME, t_dealSize AS DEAL_SIZE, city, state,
  t_BudgetAmount AS BUDGET_AMOUNT, TIMESTAMPTZ '2006-01-01 00:00:00+00' AS CREATION_DATE, TIMESTAMPTZ '2006-01-01 00:00:00+00' AS LAST_UPDATE_DATE,
  'GS1' AS CREATED_BY, 'GS1' AS LAST_UPDATED_BY
FROM lo WHERE outcome = 'insert'
