-- The lead feed under its typed schema; malformed rows keep only their raw text.
WITH lo AS ({lead_outcomes})
SELECT feed_file, line_no,
  CASE WHEN stage_outcome <> 'malformed' THEN leadNumber END AS leadNumber,
  CASE WHEN stage_outcome <> 'malformed' THEN t_customerId END AS customerId,
  CASE WHEN stage_outcome <> 'malformed' THEN t_primaryContactId END AS primaryContactId,
  CASE WHEN stage_outcome <> 'malformed' THEN leadName END AS leadName,
  CASE WHEN stage_outcome <> 'malformed' THEN t_dealSize END AS dealSize,
  CASE WHEN stage_outcome <> 'malformed' THEN city END AS city,
  CASE WHEN stage_outcome <> 'malformed' THEN state END AS state,
  CASE WHEN stage_outcome <> 'malformed' THEN Country END AS Country,
  CASE WHEN stage_outcome <> 'malformed' THEN PartyUsageCode END AS PartyUsageCode,
  CASE WHEN stage_outcome <> 'malformed' THEN PartyRole END AS PartyRole,
  CASE WHEN stage_outcome <> 'malformed' THEN t_productGroupId END AS productGroupId,
  CASE WHEN stage_outcome <> 'malformed' THEN currCode END AS currCode,
  CASE WHEN stage_outcome <> 'malformed' THEN t_BudgetAmount END AS BudgetAmount,
  CASE WHEN stage_outcome = 'malformed' THEN concat_ws(',', coalesce(leadNumber, ''), coalesce(customerId, ''),
    coalesce(primaryContactId, ''), coalesce(leadName, ''), coalesce(dealSize, ''), coalesce(city, ''),
    coalesce(state, ''), coalesce(Country, ''), coalesce(PartyUsageCode, ''), coalesce(PartyRole, ''),
    coalesce(productGroupId, ''), coalesce(currCode, ''), coalesce(BudgetAmount, '')) END AS _corrupt_record
FROM lo
