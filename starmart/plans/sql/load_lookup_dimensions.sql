SELECT 'country' AS dimension, country_id AS id, country_name AS name FROM dim_country
UNION ALL SELECT 'segment', segment_id, segment_name FROM dim_segment
UNION ALL SELECT 'product', product_id, product_name FROM dim_product
