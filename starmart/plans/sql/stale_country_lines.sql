-- with: earlier_load_tables
SELECT f.line_item_id, f.sales_order_id, f.country_id AS fact_country_id, c.country_id AS current_country_id
FROM t2_fact f LEFT JOIN (
  SELECT o.sales_order_id, t.country_id FROM src_order o
  LEFT JOIN sales_region r ON r.sales_region_id = o.sales_region_id
  LEFT JOIN territory t ON t.region_id = r.region_id) c ON c.sales_order_id = f.sales_order_id
WHERE f.country_id IS DISTINCT FROM c.country_id
