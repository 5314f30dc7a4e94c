-- Loaded accounts founded in or after 2000 per organisation name.
WITH typed AS (
  SELECT f.*,
    CASE WHEN regexp_full_match(YearEstablished, '[+-]?[0-9]+') THEN TRY_CAST(YearEstablished AS INTEGER) END AS t_YearEstablished,
    CASE WHEN regexp_full_match(YearIncorporated, '[+-]?[0-9]+') THEN TRY_CAST(YearIncorporated AS INTEGER) END AS t_YearIncorporated,
    CASE WHEN regexp_full_match(ControlYear, '[+-]?[0-9]+') THEN TRY_CAST(ControlYear AS INTEGER) END AS t_ControlYear,
    CASE WHEN regexp_full_match(DUNSNumber, '[+-]?[0-9]+') THEN TRY_CAST(DUNSNumber AS INTEGER) END AS t_DUNSNumber,
    CASE WHEN regexp_full_match(DomesticUltimateDUNSNumber, '[+-]?[0-9]+') THEN TRY_CAST(DomesticUltimateDUNSNumber AS INTEGER) END AS t_DomesticUltimateDUNSNumber,
    CASE WHEN regexp_full_match(GlobalUltimateDUNSNumber, '[+-]?[0-9]+') THEN TRY_CAST(GlobalUltimateDUNSNumber AS INTEGER) END AS t_GlobalUltimateDUNSNumber
  FROM account_feed f
), ao AS (
  SELECT *, CASE
    WHEN (YearEstablished IS NOT NULL AND t_YearEstablished IS NULL) OR (YearIncorporated IS NOT NULL AND t_YearIncorporated IS NULL)
      OR (ControlYear IS NOT NULL AND t_ControlYear IS NULL) OR (DUNSNumber IS NOT NULL AND t_DUNSNumber IS NULL)
      OR (DomesticUltimateDUNSNumber IS NOT NULL AND t_DomesticUltimateDUNSNumber IS NULL)
      OR (GlobalUltimateDUNSNumber IS NOT NULL AND t_GlobalUltimateDUNSNumber IS NULL) THEN 'malformed'
    WHEN PartyNumber IS NULL THEN 'missing_party_number'
    ELSE 'loaded' END AS outcome
  FROM typed
)
SELECT OrganizationName, CAST(count(*) AS BIGINT) AS n FROM ao WHERE outcome = 'loaded' AND t_YearEstablished >= 2000 GROUP BY OrganizationName
