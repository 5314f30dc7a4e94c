-- Inserted leads whose number exists in the target but is older than the window.
WITH lo AS ({lead_outcomes})
SELECT lo.leadNumber, CAST(lo.lead_id AS BIGINT) AS lead_id, e.lead_id AS existing_lead_id, e.creation_date AS existing_created
FROM lo JOIN existing_leads e ON e.lead_number = lo.leadNumber
WHERE lo.outcome = 'insert' AND e.creation_date <= TIMESTAMPTZ '2026-09-22 00:00:00+00'
