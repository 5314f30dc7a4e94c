-- Product groups with a US-language row.
SELECT DISTINCT prod_group_id FROM product_groups WHERE language = 'US'
