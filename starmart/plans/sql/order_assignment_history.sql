-- Successive versions with the same assignment, as periods.
, versions AS (SELECT DISTINCT sales_order_id, landed_at, sales_region_id FROM sales_order),
starts AS (SELECT *, row_number() OVER w = 1 OR sales_region_id IS DISTINCT FROM lag(sales_region_id) OVER w AS moved
           FROM versions WINDOW w AS (PARTITION BY sales_order_id ORDER BY landed_at))
SELECT sales_order_id, landed_at AS valid_from, lead(landed_at) OVER (PARTITION BY sales_order_id ORDER BY landed_at) AS valid_to, sales_region_id
FROM starts WHERE moved
