-- Budget minus deal size of each insert candidate.
WITH lo AS ({lead_outcomes})
SELECT feed_file, line_no, leadNumber, CAST(t_BudgetAmount AS BIGINT) - CAST(t_dealSize AS BIGINT) AS deal_performance
FROM lo WHERE stage_outcome = 'candidate'
