-- Product groups with no US-language row.
SELECT prod_group_id, CAST(count(DISTINCT language) AS BIGINT) AS n_languages, string_agg(DISTINCT language, ',' ORDER BY language) AS languages
FROM product_groups GROUP BY prod_group_id HAVING count(*) FILTER (WHERE language = 'US') = 0
