-- Child rows loaded into lead_resources (resource id = lead id).
WITH lo AS ({lead_outcomes})
SELECT CAST(lead_id AS BIGINT) AS LEAD_ID, PartyUsageCode AS PARTY_USAGE_CODE, t_primaryContactId AS PARTY_ID,
  PartyRole AS PARTY_ROLE, CAST(lead_id AS BIGINT) AS LEAD_RESOURCE_ID, TIMESTAMPTZ '2006-01-01 00:00:00+00' AS CREATION_DATE,
  TIMESTAMPTZ '2006-01-01 00:00:00+00' AS LAST_UPDATE_DATE, 'GS1' AS CREATED_BY, 'GS1' AS LAST_UPDATED_BY
FROM lo WHERE outcome = 'insert'
