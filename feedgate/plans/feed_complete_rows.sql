-- Well-formed rows with every acceptance field.
WITH lo AS ({lead_outcomes})
SELECT feed_file, line_no, leadNumber, t_customerId AS customerId, t_primaryContactId AS primaryContactId, leadName,
  t_dealSize AS dealSize, city, state, Country, PartyUsageCode, PartyRole, t_productGroupId AS productGroupId,
  currCode, t_BudgetAmount AS BudgetAmount FROM lo WHERE stage_outcome NOT IN ('malformed', 'missing_required', 'missing_product')
