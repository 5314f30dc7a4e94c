-- Insert candidates per performance bucket, all three present.
WITH lo AS ({lead_outcomes})
, p AS (SELECT CAST(t_BudgetAmount AS BIGINT) - CAST(t_dealSize AS BIGINT) AS d FROM lo WHERE stage_outcome = 'candidate')
SELECT 'outperformed' AS bucket, CAST(count(*) FILTER (WHERE d > 0) AS BIGINT) AS n FROM p
UNION ALL SELECT 'met', CAST(count(*) FILTER (WHERE d = 0) AS BIGINT) FROM p
UNION ALL SELECT 'underperformed', CAST(count(*) FILTER (WHERE d < 0) AS BIGINT) FROM p
