-- Lead numbers created inside the window.
SELECT DISTINCT lead_number FROM existing_leads WHERE creation_date > TIMESTAMPTZ '2026-09-22 00:00:00+00'
