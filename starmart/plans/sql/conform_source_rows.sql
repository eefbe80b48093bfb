SELECT line_item_id, sales_order_id, line_number, promotion_id, product_id, units_sold, sale_price FROM sales_order_line
