-- Lead numbers stored more than once.
SELECT lead_number, CAST(count(*) AS BIGINT) AS n, min(lead_id) AS first_lead_id, max(lead_id) AS last_lead_id, max(creation_date) AS last_created
FROM existing_leads GROUP BY lead_number HAVING count(*) >= 2
