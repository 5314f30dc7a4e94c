-- Complete rows with an unknown customer.
WITH lo AS ({lead_outcomes})
SELECT feed_file, line_no, leadNumber, t_customerId AS customerId FROM lo WHERE stage_outcome = 'unknown_customer'
