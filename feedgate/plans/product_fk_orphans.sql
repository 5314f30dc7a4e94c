-- Rows past both party checks with an unknown product group.
WITH lo AS ({lead_outcomes})
SELECT feed_file, line_no, leadNumber, t_productGroupId AS productGroupId FROM lo WHERE stage_outcome = 'unknown_product'
