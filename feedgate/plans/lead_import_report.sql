-- Feed rows per outcome of the full lead import, all nine outcomes present.
WITH lo AS ({lead_outcomes}),
names(outcome) AS (VALUES ('malformed'), ('missing_required'), ('missing_product'), ('unknown_customer'),
  ('unknown_contact'), ('unknown_product'), ('update'), ('duplicate'), ('insert'))
SELECT names.outcome, CAST(count(lo.outcome) AS BIGINT) AS n
FROM names LEFT JOIN lo ON lo.outcome = names.outcome
GROUP BY names.outcome
