-- with: earlier_load_tables
SELECT l.line_item_id, f.sale_price AS old_sale_price, l.sale_price AS new_sale_price,
       f.sales_order_date AS old_date, o.sales_order_date AS new_date
FROM t2_staged_line l JOIN t2_staged_order o ON o.sales_order_id = l.sales_order_id
JOIN t1_fact f ON f.line_item_id = l.line_item_id
WHERE l.sale_price IS DISTINCT FROM f.sale_price OR l.units_sold IS DISTINCT FROM f.units_sold
   OR l.product_id IS DISTINCT FROM f.product_id OR l.promotion_id IS DISTINCT FROM f.promotion_id
   OR l.line_number IS DISTINCT FROM f.line_number OR o.sales_order_date IS DISTINCT FROM f.sales_order_date
   OR o.sales_person_id IS DISTINCT FROM f.sales_person_id
