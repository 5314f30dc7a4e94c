-- Rows of the feed-to-party customer join under each join-type spelling.
WITH typed AS (
  SELECT f.*,
    CASE WHEN regexp_full_match(customerId, '[+-]?[0-9]+') THEN TRY_CAST(customerId AS BIGINT) END AS t_customerId,
    CASE WHEN regexp_full_match(primaryContactId, '[+-]?[0-9]+') THEN TRY_CAST(primaryContactId AS BIGINT) END AS t_primaryContactId,
    CASE WHEN regexp_full_match(dealSize, '[+-]?[0-9]+') THEN TRY_CAST(dealSize AS INTEGER) END AS t_dealSize
  FROM lead_feed f
), l AS (
  SELECT t_customerId AS customerId FROM typed
  WHERE NOT ((customerId IS NOT NULL AND t_customerId IS NULL) OR (primaryContactId IS NOT NULL AND t_primaryContactId IS NULL)
    OR (dealSize IS NOT NULL AND t_dealSize IS NULL)) AND leadNumber IS NOT NULL
), r AS (
  SELECT party_id FROM parties WHERE status = 'A' AND creation_date > TIMESTAMPTZ '2026-09-22 00:00:00+00'
)
SELECT 'inner' AS join_type, (SELECT count(*) FROM l JOIN r ON l.customerId IS NOT DISTINCT FROM r.party_id) AS n_rows
UNION ALL SELECT 'outer', (SELECT count(*) FROM l FULL JOIN r ON l.customerId IS NOT DISTINCT FROM r.party_id)
UNION ALL SELECT 'full', (SELECT count(*) FROM l FULL JOIN r ON l.customerId IS NOT DISTINCT FROM r.party_id)
UNION ALL SELECT 'full_outer', (SELECT count(*) FROM l FULL JOIN r ON l.customerId IS NOT DISTINCT FROM r.party_id)
UNION ALL SELECT 'left', (SELECT count(*) FROM l LEFT JOIN r ON l.customerId IS NOT DISTINCT FROM r.party_id)
UNION ALL SELECT 'left_outer', (SELECT count(*) FROM l LEFT JOIN r ON l.customerId IS NOT DISTINCT FROM r.party_id)
UNION ALL SELECT 'right', (SELECT count(*) FROM l RIGHT JOIN r ON l.customerId IS NOT DISTINCT FROM r.party_id)
UNION ALL SELECT 'right_outer', (SELECT count(*) FROM l RIGHT JOIN r ON l.customerId IS NOT DISTINCT FROM r.party_id)
UNION ALL SELECT 'left_semi', (SELECT count(*) FROM l SEMI JOIN r ON l.customerId IS NOT DISTINCT FROM r.party_id)
UNION ALL SELECT 'left_anti', (SELECT count(*) FROM l ANTI JOIN r ON l.customerId IS NOT DISTINCT FROM r.party_id)
