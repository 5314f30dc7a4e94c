-- Format quarantine: malformed lead rows as received.
WITH lo AS ({lead_outcomes})
SELECT feed_file, line_no, leadNumber, customerId, primaryContactId, leadName, dealSize, city, state, Country, PartyUsageCode, PartyRole, productGroupId, currCode, BudgetAmount, 'malformed' AS reason FROM lo WHERE stage_outcome = 'malformed'
