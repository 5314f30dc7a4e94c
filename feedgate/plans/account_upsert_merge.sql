-- The accounts target after one account import: known party numbers updated, new ones added.
WITH texts AS (
  SELECT *, [YearEstablished, YearIncorporated, ControlYear, DUNSNumber, DomesticUltimateDUNSNumber, GlobalUltimateDUNSNumber] AS t
  FROM account_feed
), typed AS (
  SELECT *, [CASE WHEN regexp_full_match(x, '[+-]?[0-9]+') THEN TRY_CAST(x AS INTEGER) END FOR x IN t] AS n FROM texts
), win AS (
  SELECT * FROM typed
  WHERE PartyNumber IS NOT NULL AND len([x FOR x IN t IF x IS NOT NULL]) = len([x FOR x IN n IF x IS NOT NULL])
  QUALIFY row_number() OVER (PARTITION BY PartyNumber ORDER BY received_at DESC NULLS LAST, feed_file DESC NULLS LAST, line_no DESC NULLS LAST) = 1
)
SELECT PartyNumber, OrganizationName, n[1] AS YearEstablished, n[2] AS YearIncorporated, StockSymbol, CEOName, n[3] AS ControlYear,
  CAST(n[4] AS BIGINT) AS DUNSNumber, CAST(n[5] AS BIGINT) AS DomesticUltimateDUNSNumber, CAST(n[6] AS BIGINT) AS GlobalUltimateDUNSNumber
FROM win
UNION ALL
SELECT PartyNumber, OrganizationName, YearEstablished, YearIncorporated, StockSymbol, CEOName, ControlYear,
  DUNSNumber, DomesticUltimateDUNSNumber, GlobalUltimateDUNSNumber
FROM accounts WHERE PartyNumber NOT IN (SELECT PartyNumber FROM win)
