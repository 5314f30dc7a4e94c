-- Active recent parties in creation order.
SELECT party_id, creation_date, CAST(row_number() OVER (ORDER BY creation_date, party_id) AS BIGINT) AS seq
FROM parties WHERE status = 'A' AND creation_date > TIMESTAMPTZ '2026-09-22 00:00:00+00'
