-- Every stored account with the least registry number of its family and the family's size.
WITH RECURSIVE n AS (
  SELECT PartyNumber, unnest([DUNSNumber, DomesticUltimateDUNSNumber, GlobalUltimateDUNSNumber]) AS d FROM accounts
), e AS (
  SELECT DISTINCT x.d AS a, y.d AS b FROM n x JOIN n y USING (PartyNumber) WHERE x.d IS NOT NULL AND y.d IS NOT NULL
), reached AS (
  SELECT a, b FROM e UNION SELECT reached.a, e.b FROM reached JOIN e ON reached.b = e.a
), roots AS (
  SELECT a AS d, min(b) AS root FROM reached GROUP BY a
), families AS (
  SELECT PartyNumber, min(root) AS family_duns FROM n LEFT JOIN roots USING (d) GROUP BY PartyNumber
)
SELECT PartyNumber, family_duns, CASE WHEN family_duns IS NULL THEN 1 ELSE count(*) OVER (PARTITION BY family_duns) END AS n_accounts
FROM families
