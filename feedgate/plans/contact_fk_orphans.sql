-- Rows past the customer check with an unknown contact.
WITH lo AS ({lead_outcomes})
SELECT feed_file, line_no, leadNumber, t_primaryContactId AS primaryContactId FROM lo WHERE stage_outcome = 'unknown_contact'
