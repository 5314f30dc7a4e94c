-- Deal size and budget totals over inserted leads.
WITH lo AS ({lead_outcomes})
SELECT CAST(sum(t_dealSize) AS BIGINT) AS total_deal, CAST(sum(t_BudgetAmount) AS BIGINT) AS total_budget
FROM lo WHERE outcome = 'insert'
