-- Active parties created inside the window.
SELECT party_id FROM parties WHERE status = 'A' AND creation_date > TIMESTAMPTZ '2026-09-22 00:00:00+00'
