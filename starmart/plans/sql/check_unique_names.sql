SELECT 'country' AS dimension, lower(rtrim(country_name)) AS name_key, list_sort(list(country_id)) AS ids
FROM country WHERE country_name IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'segment', lower(rtrim(segment_name)), list_sort(list(segment_id))
FROM segment WHERE segment_name IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'product', lower(rtrim(product_name)), list_sort(list(product_id))
FROM product WHERE product_name IS NOT NULL GROUP BY 2 HAVING count(*) > 1
