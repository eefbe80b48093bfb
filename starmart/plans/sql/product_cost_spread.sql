SELECT product_id, count(DISTINCT country_id) AS countries, min(manufacturing_price) AS min_cost,
       max(manufacturing_price) AS max_cost, avg(CAST(manufacturing_price AS DOUBLE)) AS avg_cost, max(rrp) AS max_rrp,
       CASE WHEN min(manufacturing_price) <> 0 THEN CAST(max(manufacturing_price) AS DOUBLE) / CAST(min(manufacturing_price) AS DOUBLE) END AS spread
FROM product_cost WHERE manufacturing_price IS NOT NULL GROUP BY product_id
