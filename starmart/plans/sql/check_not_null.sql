SELECT 'country' AS table_name, 'country_name' AS column_name, count(*) FILTER (WHERE country_name IS NULL) AS null_rows FROM country
UNION ALL SELECT 'segment', 'segment_name', count(*) FILTER (WHERE segment_name IS NULL) FROM segment
UNION ALL SELECT 'product', 'product_name', count(*) FILTER (WHERE product_name IS NULL) FROM product
UNION ALL SELECT 'sales_person', 'first_name', count(*) FILTER (WHERE first_name IS NULL) FROM sales_person
UNION ALL SELECT 'sales_person', 'last_name', count(*) FILTER (WHERE last_name IS NULL) FROM sales_person
UNION ALL SELECT 'product_cost', 'manufacturing_price', count(*) FILTER (WHERE manufacturing_price IS NULL) FROM product_cost
UNION ALL SELECT 'product_cost', 'rrp', count(*) FILTER (WHERE rrp IS NULL) FROM product_cost
UNION ALL SELECT 'sales_kpi', 'sales_year', count(*) FILTER (WHERE sales_year IS NULL) FROM sales_kpi
UNION ALL SELECT 'sales_kpi', 'kpi', count(*) FILTER (WHERE kpi IS NULL) FROM sales_kpi
UNION ALL SELECT 'sales_order', 'sales_order_date', count(*) FILTER (WHERE sales_order_date IS NULL) FROM src_order
UNION ALL SELECT 'sales_order_line', 'line_number', count(*) FILTER (WHERE line_number IS NULL) FROM src_line
UNION ALL SELECT 'sales_order_line', 'units_sold', count(*) FILTER (WHERE units_sold IS NULL) FROM src_line
UNION ALL SELECT 'sales_order_line', 'sale_price', count(*) FILTER (WHERE sale_price IS NULL) FROM src_line
