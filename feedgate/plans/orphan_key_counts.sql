-- Rejected rows per failing key value.
WITH lo AS ({lead_outcomes})
SELECT stage_outcome AS outcome,
  CASE stage_outcome WHEN 'unknown_customer' THEN t_customerId WHEN 'unknown_contact' THEN t_primaryContactId
       ELSE t_productGroupId END AS key_value, CAST(count(*) AS BIGINT) AS n
FROM lo WHERE stage_outcome LIKE 'unknown_%' GROUP BY 1, 2
