SELECT f.sales_order_id, f.sales_order_date, timezone('UTC', f.landed_at) AS landed_at,
       CAST(date_diff('day', f.sales_order_date, CAST(timezone('UTC', f.landed_at) AS DATE)) AS INTEGER) AS lag_days
FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sales_order_id ORDER BY landed_at) AS rn FROM sales_order)
      WHERE rn = 1) f
WHERE EXISTS (SELECT 1 FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sales_order_id ORDER BY landed_at) AS rn
                                            FROM sales_order) WHERE rn = 1) g
              WHERE g.landed_at < f.landed_at AND g.sales_order_date > f.sales_order_date)
