-- Well-formed rows missing a required field.
WITH lo AS ({lead_outcomes})
SELECT feed_file, line_no, leadNumber, t_customerId AS customerId, t_primaryContactId AS primaryContactId,
  leadName, PartyUsageCode FROM lo WHERE stage_outcome = 'missing_required'
