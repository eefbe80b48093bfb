-- Enrichment and refusal reason of staged lines {lines} of staged orders {orders}, named {name}.
{name} AS (
  SELECT l.line_item_id,
         CAST(year(o.sales_order_date) * 10000 + month(o.sales_order_date) * 100 + day(o.sales_order_date) AS INTEGER) AS date_order_id,
         o.sales_order_date, r.country_id, r.segment_id, o.sales_person_id, l.product_id, c.product_cost_id,
         l.promotion_id, o.sales_order_id, l.line_number, l.units_sold, l.sale_price,
         CAST(l.sale_price - CAST(l.units_sold AS DECIMAL(5,0)) * c.unit_cost AS DECIMAL(19,4)) AS profit,
         CASE WHEN l.product_id NOT IN (SELECT product_id FROM dim_product) THEN 'unknown_product'
              WHEN l.promotion_id IS NOT NULL AND l.promotion_id NOT IN (SELECT promotion_id FROM dim_promotion) THEN 'unknown_promotion'
              WHEN o.sales_person_id IS NOT NULL AND o.sales_person_id NOT IN (SELECT sales_person_id FROM dim_sales_person) THEN 'unknown_sales_person'
              WHEN l.units_sold IS NULL OR l.sale_price IS NULL THEN 'null_measure'
              WHEN c.n IS NULL THEN 'no_cost'
              WHEN c.n > 1 THEN 'many_costs'
              WHEN o.sales_order_date > DATE '2030-12-31' THEN 'outside_calendar'
         END AS reason
  FROM {lines} l JOIN {orders} o ON o.sales_order_id = l.sales_order_id
  LEFT JOIN fact_sales_region r ON r.sales_region_id = o.sales_region_id
  LEFT JOIN cost_pair c ON c.product_id = l.product_id AND c.country_id = r.country_id
)
