SELECT week_start, count(*) AS orders FROM (
  SELECT CAST(date_trunc('week', sales_order_date) AS DATE) AS week_start, landed_at
  FROM (SELECT *, row_number() OVER (PARTITION BY sales_order_id ORDER BY landed_at) AS rn FROM sales_order) WHERE rn = 1)
WHERE timezone('UTC', landed_at) < CAST(week_start + INTERVAL 37 DAY AS TIMESTAMP)
GROUP BY 1
