-- with: earlier_load_tables
SELECT l.line_item_id, l.sales_order_id, o.sales_order_date
FROM t2_staged_line l JOIN t2_staged_order o ON o.sales_order_id = l.sales_order_id
WHERE l.line_item_id NOT IN (SELECT line_item_id FROM t1_fact)
