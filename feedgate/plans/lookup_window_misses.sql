-- Party-check rejects whose party exists outside the window or inactive.
WITH lo AS ({lead_outcomes})
SELECT lo.feed_file, lo.line_no, lo.stage_outcome AS outcome, p.party_id, p.status, p.creation_date
FROM lo JOIN parties p ON p.party_id = CASE WHEN lo.stage_outcome = 'unknown_customer' THEN lo.t_customerId ELSE lo.t_primaryContactId END
WHERE lo.stage_outcome IN ('unknown_customer', 'unknown_contact')
