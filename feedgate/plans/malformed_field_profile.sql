-- Rows where each typed field breaks typing, with its least bad text.
WITH lo AS ({lead_outcomes})
SELECT 'customerId' AS field, CAST(count(*) FILTER (WHERE customerId IS NOT NULL AND t_customerId IS NULL) AS BIGINT) AS n_bad, min(customerId) FILTER (WHERE customerId IS NOT NULL AND t_customerId IS NULL) AS example FROM lo
UNION ALL SELECT 'primaryContactId' AS field, CAST(count(*) FILTER (WHERE primaryContactId IS NOT NULL AND t_primaryContactId IS NULL) AS BIGINT) AS n_bad, min(primaryContactId) FILTER (WHERE primaryContactId IS NOT NULL AND t_primaryContactId IS NULL) AS example FROM lo
UNION ALL SELECT 'dealSize' AS field, CAST(count(*) FILTER (WHERE dealSize IS NOT NULL AND t_dealSize IS NULL) AS BIGINT) AS n_bad, min(dealSize) FILTER (WHERE dealSize IS NOT NULL AND t_dealSize IS NULL) AS example FROM lo
UNION ALL SELECT 'productGroupId' AS field, CAST(count(*) FILTER (WHERE productGroupId IS NOT NULL AND t_productGroupId IS NULL) AS BIGINT) AS n_bad, min(productGroupId) FILTER (WHERE productGroupId IS NOT NULL AND t_productGroupId IS NULL) AS example FROM lo
UNION ALL SELECT 'BudgetAmount' AS field, CAST(count(*) FILTER (WHERE BudgetAmount IS NOT NULL AND t_BudgetAmount IS NULL) AS BIGINT) AS n_bad, min(BudgetAmount) FILTER (WHERE BudgetAmount IS NOT NULL AND t_BudgetAmount IS NULL) AS example FROM lo
