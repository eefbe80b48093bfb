SELECT sales_order_date, count(*) AS orders FROM src_order
WHERE sales_order_date >= DATE '2001-01-01' AND sales_order_date > DATE '2030-12-31'
GROUP BY 1
