-- Nulls per acceptance field among well-formed rows.
WITH lo AS ({lead_outcomes}), w AS (SELECT * FROM lo WHERE stage_outcome <> 'malformed')
SELECT 'leadNumber' AS field, CAST(count(*) FILTER (WHERE leadNumber IS NULL) AS BIGINT) AS n_null FROM w
UNION ALL SELECT 'customerId' AS field, CAST(count(*) FILTER (WHERE t_customerId IS NULL) AS BIGINT) AS n_null FROM w
UNION ALL SELECT 'primaryContactId' AS field, CAST(count(*) FILTER (WHERE t_primaryContactId IS NULL) AS BIGINT) AS n_null FROM w
UNION ALL SELECT 'leadName' AS field, CAST(count(*) FILTER (WHERE leadName IS NULL) AS BIGINT) AS n_null FROM w
UNION ALL SELECT 'PartyUsageCode' AS field, CAST(count(*) FILTER (WHERE PartyUsageCode IS NULL) AS BIGINT) AS n_null FROM w
UNION ALL SELECT 'productGroupId' AS field, CAST(count(*) FILTER (WHERE t_productGroupId IS NULL) AS BIGINT) AS n_null FROM w
