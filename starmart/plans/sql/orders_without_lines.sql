SELECT sales_order_id, sales_order_date, sales_region_id FROM src_order
WHERE sales_order_id NOT IN (SELECT sales_order_id FROM sales_order_line)
