SELECT 'country' AS table_name, 'country_name' AS column_name, country_id AS id, country_name AS value,
       CAST(length(country_name) AS INTEGER) AS length FROM country WHERE length(country_name) > 28
UNION ALL SELECT 'segment', 'segment_name', segment_id, segment_name, length(segment_name) FROM segment WHERE length(segment_name) > 28
UNION ALL SELECT 'product', 'product_name', product_id, product_name, length(product_name) FROM product WHERE length(product_name) > 12
UNION ALL SELECT 'sales_person', 'first_name', sales_person_id, first_name, length(first_name) FROM sales_person WHERE length(first_name) > 32
UNION ALL SELECT 'sales_person', 'last_name', sales_person_id, last_name, length(last_name) FROM sales_person WHERE length(last_name) > 32
UNION ALL SELECT 'sales_person', 'gender', sales_person_id, gender, length(gender) FROM sales_person WHERE length(gender) > 10
UNION ALL SELECT 'sales_order', 'sales_order_number', sales_order_id, sales_order_number, length(sales_order_number)
FROM src_order WHERE length(sales_order_number) > 24
