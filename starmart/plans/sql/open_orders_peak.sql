-- Every open day of every order, counted.
, current_orders AS (SELECT sales_order_id, arg_max(struct_pack(p := sales_person_id), landed_at).p AS sales_person_id,
                            arg_max(sales_order_date, landed_at) AS opened FROM sales_order GROUP BY 1),
closed AS (SELECT sales_order_id, CAST(max(landed_at) AS DATE) AS closed FROM sales_order_line GROUP BY 1),
open_days AS (SELECT sales_order_id, sales_person_id, CAST(unnest(generate_series(opened, closed, INTERVAL 1 DAY)) AS DATE) AS day
              FROM current_orders JOIN closed USING (sales_order_id) WHERE opened <= closed),
counts AS (SELECT sales_person_id, day, count(*) AS n FROM open_days GROUP BY 1, 2),
years AS (SELECT sales_person_id, year(day) AS y, count(DISTINCT sales_order_id) AS orders FROM open_days GROUP BY 1, 2)
SELECT c.sales_person_id, CAST(y AS INTEGER) AS calendar_year, max(n) AS peak, arg_max(day, struct_pack(n := n, d := -date_diff('day', DATE '1970-01-01', day))) AS peak_day,
       any_value(orders) AS orders
FROM counts c JOIN years y ON c.sales_person_id IS NOT DISTINCT FROM y.sales_person_id AND year(day) = y GROUP BY 1, 2
