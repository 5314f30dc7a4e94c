-- Child rows loaded into lead_items (association id = lead id).
WITH lo AS ({lead_outcomes})
SELECT CAST(lead_id AS BIGINT) AS LEAD_ID, t_productGroupId AS PRODUCT_GROUP_ID, currCode AS CONV_CURR_CODE,
  CAST(lead_id AS BIGINT) AS PROD_ASSOC_ID, TIMESTAMPTZ '2006-01-01 00:00:00+00' AS CREATION_DATE, TIMESTAMPTZ '2006-01-01 00:00:00+00' AS LAST_UPDATE_DATE,
  'GS1' AS CREATED_BY, 'GS1' AS LAST_UPDATED_BY
FROM lo WHERE outcome = 'insert'
