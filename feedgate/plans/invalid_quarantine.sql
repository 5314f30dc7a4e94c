-- Invalid-row quarantine: missing fields and key failures, as received.
WITH lo AS ({lead_outcomes})
SELECT feed_file, line_no, leadNumber, customerId, primaryContactId, leadName, dealSize, city, state, Country, PartyUsageCode, PartyRole, productGroupId, currCode, BudgetAmount, stage_outcome AS reason FROM lo
WHERE stage_outcome IN ('missing_required', 'unknown_customer', 'unknown_contact', 'unknown_product')
