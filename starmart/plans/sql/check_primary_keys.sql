SELECT table_name, key_value, rows FROM (
  SELECT 'country' AS table_name, country_id AS key_value, count(*) AS rows FROM (SELECT DISTINCT * FROM country) GROUP BY 2
  UNION ALL SELECT 'segment', segment_id, count(*) FROM (SELECT DISTINCT * FROM segment) GROUP BY 2
  UNION ALL SELECT 'territory', region_id, count(*) FROM (SELECT DISTINCT * FROM territory) GROUP BY 2
  UNION ALL SELECT 'product', product_id, count(*) FROM (SELECT DISTINCT * FROM product) GROUP BY 2
  UNION ALL SELECT 'product_cost', product_cost_id, count(*) FROM (SELECT DISTINCT * FROM product_cost) GROUP BY 2
  UNION ALL SELECT 'promotion', promotion_id, count(*) FROM (SELECT DISTINCT * FROM promotion) GROUP BY 2
  UNION ALL SELECT 'sales_person', sales_person_id, count(*) FROM (SELECT DISTINCT * FROM sales_person) GROUP BY 2
  UNION ALL SELECT 'sales_region', sales_region_id, count(*) FROM (SELECT DISTINCT * FROM sales_region) GROUP BY 2
  UNION ALL SELECT 'sales_kpi', kpi_id, count(*) FROM (SELECT DISTINCT * FROM sales_kpi) GROUP BY 2
  UNION ALL SELECT 'sales_order', sales_order_id, count(*) FROM (SELECT DISTINCT * FROM sales_order) GROUP BY 2
  UNION ALL SELECT 'sales_order_line', line_item_id, count(*) FROM (SELECT DISTINCT * FROM sales_order_line) GROUP BY 2)
WHERE key_value IS NULL OR rows > 1
