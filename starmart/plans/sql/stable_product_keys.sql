-- Each product's first load, then one running number over loads and ids.
, sold AS (SELECT product_id, min(timezone('UTC', landed_at)) AS sold_at FROM sales_order_line GROUP BY 1),
span AS (SELECT year(min(timezone('UTC', landed_at))) + 1 AS first_year, max(timezone('UTC', landed_at)) AS last FROM sales_order_line),
loads AS (SELECT make_date(first_year, 1, 1) AS first_day, greatest(make_date(first_year, 1, 1), make_date(
            CASE WHEN date_trunc('year', last) = last THEN year(last) ELSE year(last) + 1 END, 1, 1)) AS last_day FROM span),
known AS (SELECT p.product_id, CASE WHEN sold_at IS NULL THEN last_day
            ELSE least(last_day, greatest(first_day, make_date(year(sold_at) + 1, 1, 1))) END AS first_load
          FROM product p LEFT JOIN sold USING (product_id), loads)
SELECT product_id, row_number() OVER (ORDER BY first_load, product_id) AS product_key, first_load FROM known
