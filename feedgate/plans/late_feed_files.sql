-- Files that arrived more than a day after the date in their name.
WITH f AS (
  SELECT 'lead' AS source, feed_file, min(received_at) AS received_at FROM lead_feed GROUP BY feed_file
  UNION ALL SELECT 'account', feed_file, min(received_at) FROM account_feed GROUP BY feed_file
), d AS (
  SELECT *, (epoch_us(received_at) - epoch_us(strptime(regexp_extract(feed_file, '(^|[^0-9])([0-9]{8})([^0-9]|$)', 2) || ' +0000', '%Y%m%d %z'))) / 3.6e9 AS delay_hours FROM f
)
SELECT source, feed_file, received_at, CAST(delay_hours AS DOUBLE) AS delay_hours FROM d WHERE delay_hours > 24
