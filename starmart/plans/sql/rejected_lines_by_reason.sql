SELECT r.reason, CAST(year(o.sales_order_date) AS INTEGER) AS calendar_year, count(*) AS lines,
       CAST(coalesce(sum(l.sale_price), 0) AS DECIMAL(38,4)) AS refused_sales
FROM rejected_fact_sales r JOIN staged_order o ON o.sales_order_id = r.sales_order_id
JOIN src_line l ON l.line_item_id = r.line_item_id
GROUP BY ALL
