-- Stored leads per corporate family.
WITH f AS (
  SELECT *, coalesce(CAST(family_duns AS VARCHAR), '=' || PartyNumber) AS family FROM ({account_corporate_families})
), fam AS (
  SELECT family, min(PartyNumber) AS first_party_number, max(family_duns) AS family_duns, max(n_accounts) AS n_accounts FROM f GROUP BY family
), l AS (
  SELECT e.*, f.family FROM existing_leads e LEFT JOIN parties p ON p.party_id = e.customer_id LEFT JOIN f ON f.PartyNumber = p.party_number
)
SELECT first_party_number, family_duns, coalesce(n_accounts, 0) AS n_accounts, count(DISTINCT customer_id) AS n_customers, count(*) AS n_leads,
  CAST(sum(deal_size) AS BIGINT) AS total_deal, CAST(sum(budget_amount) AS BIGINT) AS total_budget
FROM l LEFT JOIN fam USING (family)
GROUP BY first_party_number, family_duns, n_accounts
