SELECT line_item_id, sales_order_id, reason FROM rejected_fact_sales
UNION ALL
SELECT line_item_id, sales_order_id, 'missing_order' FROM src_line
WHERE sales_order_id NOT IN (SELECT sales_order_id FROM sales_order)
