-- Existing leads whose customer or contact is not in the party master.
SELECT lead_id, role, party_id FROM (
  SELECT lead_id, 'customer' AS role, customer_id AS party_id FROM existing_leads
  UNION ALL SELECT lead_id, 'contact', primary_contact_id FROM existing_leads) r
WHERE party_id IS NOT NULL AND party_id NOT IN (SELECT party_id FROM parties)
