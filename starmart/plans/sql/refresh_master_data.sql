SELECT 'sales_person' AS table_name, 0 AS inserted, 0 AS updated,
       (SELECT count(*) FROM sales_person) - (SELECT count(*) FROM dim_sales_person) AS rejected
UNION ALL SELECT 'sales_region', 0, 0, (SELECT count(*) FROM sales_region) - (SELECT count(*) FROM fact_sales_region)
UNION ALL SELECT 'product_cost', 0, 0, (SELECT count(*) FROM product_cost) - (SELECT count(*) FROM fact_product_cost)
UNION ALL SELECT 'country', 0, 0, (SELECT count(*) FROM country) - (SELECT count(*) FROM dim_country)
UNION ALL SELECT 'segment', 0, 0, (SELECT count(*) FROM segment) - (SELECT count(*) FROM dim_segment)
UNION ALL SELECT 'product', 0, 0, (SELECT count(*) FROM product) - (SELECT count(*) FROM dim_product)
UNION ALL SELECT 'calendar', (SELECT count(*) FROM range(DATE '2031-01-01', DATE '2032-01-01', INTERVAL 1 DAY)), 0, 0
