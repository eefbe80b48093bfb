-- A first load as of 2016-01-01 00:00 UTC (prefix t1), the cursor it leaves, and
-- what a later load over every row stages from that cursor (prefix t2).
t1_order AS (
  SELECT sales_order_id, sales_order_number, sales_order_date, sales_person_id, sales_region_id FROM (
    SELECT *, row_number() OVER (PARTITION BY sales_order_id ORDER BY landed_at DESC) AS rn FROM sales_order
    WHERE landed_at <= TIMESTAMPTZ '2016-01-01 00:00:00+00')
  WHERE rn = 1
),
t1_line AS (
  SELECT line_item_id, sales_order_id, line_number, promotion_id, product_id, units_sold, sale_price FROM (
    SELECT *, row_number() OVER (PARTITION BY line_item_id ORDER BY landed_at DESC) AS rn FROM sales_order_line
    WHERE landed_at <= TIMESTAMPTZ '2016-01-01 00:00:00+00')
  WHERE rn = 1
),
t1_staged_order AS (SELECT * FROM t1_order WHERE sales_order_date >= DATE '2001-01-01'),
t1_staged_line AS (SELECT * FROM t1_line WHERE sales_order_id IN (SELECT sales_order_id FROM t1_staged_order)),
{enrich:t1_enriched:t1_staged_order:t1_staged_line},
t1_fact AS (SELECT * EXCLUDE (reason) FROM t1_enriched WHERE reason IS NULL),
t1_cursor AS (SELECT coalesce(max(sales_order_date), DATE '2001-01-01') AS cursor FROM t1_fact),
t2_staged_order AS (SELECT * FROM src_order WHERE sales_order_date >= (SELECT cursor FROM t1_cursor)),
t2_staged_line AS (SELECT * FROM src_line WHERE sales_order_id IN (SELECT sales_order_id FROM t2_staged_order)),
{enrich:t2_enriched:t2_staged_order:t2_staged_line},
t2_fact AS (
  SELECT f.* FROM t1_fact f WHERE f.line_item_id NOT IN (SELECT line_item_id FROM t2_enriched WHERE reason IS NULL)
  UNION ALL
  SELECT e.line_item_id, e.date_order_id, e.sales_order_date,
         CASE WHEN f.line_item_id IS NULL THEN e.country_id ELSE f.country_id END,
         CASE WHEN f.line_item_id IS NULL THEN e.segment_id ELSE f.segment_id END,
         e.sales_person_id, e.product_id, e.product_cost_id, e.promotion_id,
         CASE WHEN f.line_item_id IS NULL THEN e.sales_order_id ELSE f.sales_order_id END,
         e.line_number, e.units_sold, e.sale_price, e.profit
  FROM t2_enriched e LEFT JOIN t1_fact f ON f.line_item_id = e.line_item_id
  WHERE e.reason IS NULL
),
w_staged_order AS (SELECT * FROM src_order WHERE sales_order_date >= DATE '2015-01-01'),
w_staged_line AS (SELECT * FROM src_line WHERE sales_order_id IN (SELECT sales_order_id FROM w_staged_order)),
{enrich:w_enriched:w_staged_order:w_staged_line},
w_fact AS (
  SELECT f.* FROM t1_fact f WHERE f.line_item_id NOT IN (SELECT line_item_id FROM w_enriched WHERE reason IS NULL)
  UNION ALL
  SELECT e.line_item_id, e.date_order_id, e.sales_order_date,
         CASE WHEN f.line_item_id IS NULL THEN e.country_id ELSE f.country_id END,
         CASE WHEN f.line_item_id IS NULL THEN e.segment_id ELSE f.segment_id END,
         e.sales_person_id, e.product_id, e.product_cost_id, e.promotion_id,
         CASE WHEN f.line_item_id IS NULL THEN e.sales_order_id ELSE f.sales_order_id END,
         e.line_number, e.units_sold, e.sale_price, e.profit
  FROM w_enriched e LEFT JOIN t1_fact f ON f.line_item_id = e.line_item_id
  WHERE e.reason IS NULL
)
