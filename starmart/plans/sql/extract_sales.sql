SELECT * FROM src_line WHERE sales_order_id IN (SELECT sales_order_id FROM src_order WHERE sales_order_date >= DATE '2016-01-01')
