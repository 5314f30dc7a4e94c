-- Well-formed complete rows except for the product group.
WITH lo AS ({lead_outcomes})
SELECT feed_file, line_no, leadNumber FROM lo WHERE stage_outcome = 'missing_product'
