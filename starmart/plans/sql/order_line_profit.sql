SELECT l.line_item_id, t.country_id, CASE WHEN c.n = 1 THEN c.unit_cost END AS unit_cost,
       CAST(l.sale_price - CAST(l.units_sold AS DECIMAL(5,0)) * CASE WHEN c.n = 1 THEN c.unit_cost END AS DECIMAL(38,4)) AS profit
FROM src_line l JOIN src_order o ON o.sales_order_id = l.sales_order_id
LEFT JOIN sales_region r ON r.sales_region_id = o.sales_region_id
LEFT JOIN territory t ON t.region_id = r.region_id
LEFT JOIN (SELECT product_id, country_id, count(*) AS n, min(manufacturing_price) AS unit_cost FROM product_cost GROUP BY ALL) c
  ON c.product_id = l.product_id AND c.country_id = t.country_id
