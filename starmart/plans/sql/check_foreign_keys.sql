SELECT child_table, child_column, parent_table, count(*) FILTER (WHERE v IS NOT NULL AND NOT ok) AS orphan_rows,
       count(DISTINCT v) FILTER (WHERE v IS NOT NULL AND NOT ok) AS orphan_values
FROM (
  SELECT 'territory' AS child_table, 'country_id' AS child_column, 'country' AS parent_table, country_id AS v,
         country_id IN (SELECT country_id FROM country) AS ok FROM territory
  UNION ALL SELECT 'territory', 'segment_id', 'segment', segment_id, segment_id IN (SELECT segment_id FROM segment) FROM territory
  UNION ALL SELECT 'sales_region', 'region_id', 'territory', region_id, region_id IN (SELECT region_id FROM territory) FROM sales_region
  UNION ALL SELECT 'sales_region', 'sales_person_id', 'sales_person', sales_person_id, sales_person_id IN (SELECT sales_person_id FROM sales_person) FROM sales_region
  UNION ALL SELECT 'sales_kpi', 'sales_person_id', 'sales_person', sales_person_id, sales_person_id IN (SELECT sales_person_id FROM sales_person) FROM sales_kpi
  UNION ALL SELECT 'sales_kpi', 'sales_region_id', 'sales_region', sales_region_id, sales_region_id IN (SELECT sales_region_id FROM sales_region) FROM sales_kpi
  UNION ALL SELECT 'product_cost', 'product_id', 'product', product_id, product_id IN (SELECT product_id FROM product) FROM product_cost
  UNION ALL SELECT 'product_cost', 'country_id', 'country', country_id, country_id IN (SELECT country_id FROM country) FROM product_cost
  UNION ALL SELECT 'promotion', 'product_id', 'product', product_id, product_id IN (SELECT product_id FROM product) FROM promotion
  UNION ALL SELECT 'sales_order', 'sales_person_id', 'sales_person', sales_person_id, sales_person_id IN (SELECT sales_person_id FROM sales_person) FROM src_order
  UNION ALL SELECT 'sales_order', 'sales_region_id', 'sales_region', sales_region_id, sales_region_id IN (SELECT sales_region_id FROM sales_region) FROM src_order
  UNION ALL SELECT 'sales_order_line', 'sales_order_id', 'sales_order', sales_order_id, sales_order_id IN (SELECT sales_order_id FROM src_order) FROM src_line
  UNION ALL SELECT 'sales_order_line', 'promotion_id', 'promotion', promotion_id, promotion_id IN (SELECT promotion_id FROM promotion) FROM src_line
  UNION ALL SELECT 'sales_order_line', 'product_id', 'product', product_id, product_id IN (SELECT product_id FROM product) FROM src_line) refs
GROUP BY ALL
