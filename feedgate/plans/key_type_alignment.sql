-- Text customer ids read as 64-bit keys and matched against all parties.
WITH k AS (SELECT feed_file, line_no, customerId,
  CASE WHEN regexp_full_match(customerId, '[+-]?[0-9]+') THEN TRY_CAST(customerId AS BIGINT) END AS customer_key FROM lead_feed)
SELECT feed_file, line_no, customerId, customer_key,
  coalesce(customer_key IN (SELECT party_id FROM parties), false) AS matched FROM k
