-- Per lead file: rows, refused rows, inserted rows, refused share and top refusal reason.
WITH lo AS ({lead_outcomes}),
per AS (SELECT feed_file, outcome, count(*) AS n FROM lo GROUP BY 1, 2),
top AS (
  SELECT feed_file, outcome AS top_reason,
    row_number() OVER (PARTITION BY feed_file ORDER BY n DESC, outcome) AS rk
  FROM per WHERE outcome IN ('malformed', 'missing_required', 'unknown_customer', 'unknown_contact', 'unknown_product')
)
SELECT p.feed_file, CAST(sum(n) AS BIGINT) AS n_rows,
  CAST(coalesce(sum(n) FILTER (WHERE outcome IN ('malformed', 'missing_required', 'unknown_customer', 'unknown_contact', 'unknown_product')), 0) AS BIGINT) AS n_refused,
  CAST(coalesce(sum(n) FILTER (WHERE outcome = 'insert'), 0) AS BIGINT) AS n_inserted,
  CAST(coalesce(sum(n) FILTER (WHERE outcome IN ('malformed', 'missing_required', 'unknown_customer', 'unknown_contact', 'unknown_product')), 0) AS DOUBLE) / sum(n) AS refused_share,
  max(t.top_reason) AS top_reason
FROM per p LEFT JOIN top t ON t.feed_file = p.feed_file AND t.rk = 1
GROUP BY p.feed_file
