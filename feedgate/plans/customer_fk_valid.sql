-- Complete rows with a valid customer.
WITH lo AS ({lead_outcomes})
SELECT feed_file, line_no, leadNumber, t_customerId AS customerId FROM lo WHERE stage_outcome NOT IN ('malformed', 'missing_required', 'missing_product') AND stage_outcome <> 'unknown_customer'
