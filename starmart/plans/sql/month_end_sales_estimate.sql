, first_orders AS (SELECT sales_order_id, arg_min(sales_order_date, landed_at) AS d, min(landed_at) AS landed FROM sales_order GROUP BY 1),
first_lines AS (SELECT line_item_id, arg_min(struct_pack(o := sales_order_id, p := sale_price), landed_at) AS f, min(landed_at) AS landed
                FROM sales_order_line GROUP BY 1),
landings AS (
  SELECT date_trunc('month', o.d)::DATE AS m, coalesce(l.f.p, 0) AS price,
         greatest(0, date_diff('month', o.d, CAST(greatest(o.landed, l.landed) AS DATE))) AS age
  FROM first_lines l JOIN first_orders o ON l.f.o = o.sales_order_id
  WHERE o.d >= DATE '2001-01-01' AND o.d < DATE '2018-07-01' AND greatest(o.landed, l.landed) < TIMESTAMPTZ '2018-07-01 00:00:00+00'),
months AS (SELECT DISTINCT m, date_diff('month', m, DATE '2018-06-01') AS age_now FROM landings),
sums AS (SELECT m, age, sum(price) AS s FROM landings GROUP BY 1, 2),
reached AS (SELECT m, age_now, a, coalesce((SELECT sum(s) FROM sums WHERE sums.m = months.m AND sums.age <= a), 0) AS c
            FROM months, generate_series(0, 400) ages(a) WHERE a <= age_now),
growth AS (SELECT x.a, CASE WHEN sum(x.c) = 0 THEN 1 ELSE CAST(sum(y.c) AS DOUBLE) / CAST(sum(x.c) AS DOUBLE) END AS g
           FROM reached x JOIN reached y ON x.m = y.m AND y.a = x.a + 1 GROUP BY 1)
SELECT m AS order_month, CAST(c AS DECIMAL(38,4)) AS landed,
       CAST(c AS DOUBLE) * coalesce((SELECT product(g) FROM growth WHERE growth.a >= age_now), 1) AS expected
FROM reached WHERE a = age_now
