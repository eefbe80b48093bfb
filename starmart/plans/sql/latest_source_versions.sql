SELECT l.line_item_id, l.sales_order_id, l.line_number, l.promotion_id, l.product_id, l.units_sold, l.sale_price,
       timezone('UTC', l.landed_at) AS landed_at, v.versions
FROM (SELECT *, row_number() OVER (PARTITION BY line_item_id ORDER BY landed_at DESC) AS rn FROM sales_order_line) l
JOIN (SELECT line_item_id, count(DISTINCT landed_at) AS versions FROM sales_order_line GROUP BY 1) v
  ON v.line_item_id = l.line_item_id
WHERE l.rn = 1
