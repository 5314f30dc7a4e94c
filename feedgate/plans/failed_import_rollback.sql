-- Leads that differ between the import of the whole feed and that of the files whose run did not fail.
WITH failed AS (SELECT feed FROM ({notice_latest_status}) WHERE event = 'FAILED'),
whole AS ({leads_upsert_merge}),
other AS (
  WITH lead_feed AS (SELECT * FROM main.lead_feed WHERE feed_file NOT IN (SELECT feed FROM failed))
  SELECT * FROM ({leads_upsert_merge})
), top AS (SELECT max(lead_id) AS m FROM existing_leads),
after AS (
  SELECT o.* REPLACE (CASE WHEN o.lead_id > m THEN w.lead_id ELSE o.lead_id END AS lead_id)
  FROM other o CROSS JOIN top LEFT JOIN whole w ON w.lead_number = o.lead_number AND w.lead_id > m AND o.lead_id > m
)
SELECT w.lead_id, w.lead_number, CASE WHEN a.lead_id IS NULL THEN 'deleted' ELSE 'restored' END AS action,
  a.customer_id, a.primary_contact_id, a.lead_name, a.deal_size, a.city, a.state, a.budget_amount, a.creation_date, a.last_update_date, a.created_by, a.last_updated_by
FROM whole w LEFT JOIN after a USING (lead_id)
WHERE a.lead_id IS NULL OR w IS DISTINCT FROM a
