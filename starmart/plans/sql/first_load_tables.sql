-- The warehouse tables a first load builds from the source tables (floor and
-- from_date 2001-01-01, calendar 2001-01-01 to 2030-12-31), stated as plain SQL
-- common table expressions.  Each query statement is "WITH" + this + its SELECT.
src_order AS (
  SELECT sales_order_id, sales_order_number, sales_order_date, sales_person_id, sales_region_id FROM (
    SELECT *, row_number() OVER (PARTITION BY sales_order_id ORDER BY landed_at DESC) AS rn FROM sales_order)
  WHERE rn = 1
),
src_line AS (
  SELECT line_item_id, sales_order_id, line_number, promotion_id, product_id, units_sold, sale_price FROM (
    SELECT *, row_number() OVER (PARTITION BY line_item_id ORDER BY landed_at DESC) AS rn FROM sales_order_line)
  WHERE rn = 1
),
dim_country AS (
  SELECT country_id, country_name FROM (
    SELECT *, row_number() OVER (PARTITION BY lower(rtrim(country_name)) ORDER BY country_id) AS rn
    FROM country WHERE country_name IS NOT NULL AND length(country_name) <= 28)
  WHERE rn = 1
),
dim_segment AS (
  SELECT segment_id, segment_name FROM (
    SELECT *, row_number() OVER (PARTITION BY lower(rtrim(segment_name)) ORDER BY segment_id) AS rn
    FROM segment WHERE segment_name IS NOT NULL AND length(segment_name) <= 28)
  WHERE rn = 1
),
dim_product AS (
  SELECT product_id, product_name FROM (
    SELECT *, row_number() OVER (PARTITION BY lower(rtrim(product_name)) ORDER BY product_id) AS rn
    FROM product WHERE product_name IS NOT NULL AND length(product_name) <= 12)
  WHERE rn = 1
),
dim_sales_person AS (
  SELECT * FROM sales_person
  WHERE first_name IS NOT NULL AND last_name IS NOT NULL AND first_name <> '' AND last_name <> ''
    AND length(first_name) <= 32 AND length(last_name) <= 32
),
fact_sales_region AS (
  SELECT sr.sales_region_id, t.country_id, t.segment_id, sr.sales_person_id
  FROM sales_region sr LEFT JOIN territory t ON t.region_id = sr.region_id
  WHERE (t.country_id IS NULL OR t.country_id IN (SELECT country_id FROM dim_country))
    AND (t.segment_id IS NULL OR t.segment_id IN (SELECT segment_id FROM dim_segment))
    AND (sr.sales_person_id IS NULL OR sr.sales_person_id IN (SELECT sales_person_id FROM dim_sales_person))
),
fact_product_cost AS (
  SELECT product_cost_id, country_id, product_id, manufacturing_price, rrp FROM product_cost
  WHERE manufacturing_price IS NOT NULL AND rrp IS NOT NULL
    AND product_id IN (SELECT product_id FROM dim_product) AND country_id IN (SELECT country_id FROM dim_country)
),
dim_promotion AS (
  SELECT * FROM promotion
  WHERE (promotion_year >= 2001 OR promotion_year IS NULL)
    AND (product_id IS NULL OR product_id IN (SELECT product_id FROM dim_product))
),
fact_kpi AS (
  SELECT k.kpi_id, k.sales_person_id, r.country_id, r.segment_id, k.sales_year, k.kpi
  FROM sales_kpi k LEFT JOIN fact_sales_region r ON r.sales_region_id = k.sales_region_id
  WHERE k.sales_year >= 2001 AND k.kpi IS NOT NULL
    AND (k.sales_person_id IS NULL OR k.sales_person_id IN (SELECT sales_person_id FROM dim_sales_person))
),
dim_date AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_id, d AS full_date,
         CAST(dayofweek(d) + 1 AS INTEGER) AS day_number_of_week,
         ['Sunday', 'Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday'][dayofweek(d) + 1] AS english_day_name,
         ['domingo', 'lunes', 'martes', 'miércoles', 'jueves', 'viernes', 'sábado'][dayofweek(d) + 1] AS spanish_day_name,
         ['dimanche', 'lundi', 'mardi', 'mercredi', 'jeudi', 'vendredi', 'samedi'][dayofweek(d) + 1] AS french_day_name,
         ['Sonntag', 'Montag', 'Dienstag', 'Mittwoch', 'Donnerstag', 'Freitag', 'Samstag'][dayofweek(d) + 1] AS german_day_name,
         substr(['Sunday', 'Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday'][dayofweek(d) + 1], 1, 3) AS day_name_abbr,
         CAST(month(d) AS INTEGER) AS month_number,
         ['January', 'February', 'March', 'April', 'May', 'June', 'July', 'August', 'September', 'October', 'November', 'December'][month(d)] AS english_month_name,
         ['enero', 'febrero', 'marzo', 'abril', 'mayo', 'junio', 'julio', 'agosto', 'septiembre', 'octubre', 'noviembre', 'diciembre'][month(d)] AS spanish_month_name,
         ['janvier', 'février', 'mars', 'avril', 'mai', 'juin', 'juillet', 'août', 'septembre', 'octobre', 'novembre', 'décembre'][month(d)] AS french_month_name,
         ['Januar', 'Februar', 'März', 'April', 'Mai', 'Juni', 'Juli', 'August', 'September', 'Oktober', 'November', 'Dezember'][month(d)] AS german_month_name,
         substr(['January', 'February', 'March', 'April', 'May', 'June', 'July', 'August', 'September', 'October', 'November', 'December'][month(d)], 1, 3) AS month_name_abbr,
         CAST(year(d) AS INTEGER) AS calendar_year, CAST(quarter(d) AS INTEGER) AS calendar_quarter,
         CASE WHEN month(d) <= 6 THEN 1 ELSE 2 END AS calendar_semester
  FROM (SELECT CAST(range AS DATE) AS d FROM range(DATE '2001-01-01', DATE '2031-01-01', INTERVAL 1 DAY))
),
staged_order AS (SELECT * FROM src_order WHERE sales_order_date >= DATE '2001-01-01'),
staged_line AS (SELECT * FROM src_line WHERE sales_order_id IN (SELECT sales_order_id FROM staged_order)),
cost_pair AS (
  SELECT product_id, country_id, count(*) AS n, min(product_cost_id) AS product_cost_id,
         min(manufacturing_price) AS unit_cost
  FROM fact_product_cost GROUP BY product_id, country_id
),
enriched_line AS (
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
  FROM staged_line l JOIN staged_order o ON o.sales_order_id = l.sales_order_id
  LEFT JOIN fact_sales_region r ON r.sales_region_id = o.sales_region_id
  LEFT JOIN cost_pair c ON c.product_id = l.product_id AND c.country_id = r.country_id
),
fact_sales AS (
  SELECT line_item_id, date_order_id, sales_order_date, country_id, segment_id, sales_person_id, product_id,
         product_cost_id, promotion_id, sales_order_id, line_number, units_sold, sale_price, profit
  FROM enriched_line WHERE reason IS NULL
),
rejected_fact_sales AS (SELECT line_item_id, sales_order_id, reason FROM enriched_line WHERE reason IS NOT NULL),
total_yearly_sales AS (
  SELECT CAST(year(f.sales_order_date) AS INTEGER) AS calendar_year, c.country_name, s.segment_name,
         CAST(sum(f.sale_price) AS DECIMAL(38,4)) AS total_yearly_sales
  FROM fact_sales f LEFT JOIN dim_country c ON c.country_id = f.country_id
  LEFT JOIN dim_segment s ON s.segment_id = f.segment_id
  GROUP BY ALL
),
total_yearly_kpi AS (
  SELECT k.sales_year, c.country_name, s.segment_name, CAST(sum(k.kpi) AS DECIMAL(38,4)) AS total_yearly_kpi
  FROM fact_kpi k LEFT JOIN dim_country c ON c.country_id = k.country_id
  LEFT JOIN dim_segment s ON s.segment_id = k.segment_id
  GROUP BY ALL
),
stream_version AS (
  SELECT DISTINCT line_item_id, sales_order_id, line_number, promotion_id, product_id, units_sold, sale_price, landed_at
  FROM sales_order_line
),
stream_matched AS (
  SELECT v.*, o.sales_order_date, o.sales_person_id, o.sales_region_id, o.landed_at AS order_landed_at
  FROM stream_version v LEFT JOIN (
    SELECT v2.line_item_id, v2.landed_at AS line_landed_at, o2.*,
           row_number() OVER (PARTITION BY v2.line_item_id, v2.landed_at ORDER BY o2.landed_at DESC) AS rn
    FROM stream_version v2 JOIN sales_order o2 ON o2.sales_order_id = v2.sales_order_id AND o2.landed_at <= v2.landed_at
  ) o ON o.line_item_id = v.line_item_id AND o.line_landed_at = v.landed_at AND o.rn = 1
  WHERE o.sales_order_date IS NULL OR o.sales_order_date >= DATE '2001-01-01'
),
stream_enriched AS (
  SELECT m.line_item_id, m.landed_at,
         CAST(year(m.sales_order_date) * 10000 + month(m.sales_order_date) * 100 + day(m.sales_order_date) AS INTEGER) AS date_order_id,
         m.sales_order_date, r.country_id, r.segment_id, m.sales_person_id, m.product_id, c.product_cost_id,
         m.promotion_id, m.sales_order_id, m.line_number, m.units_sold, m.sale_price,
         CAST(m.sale_price - CAST(m.units_sold AS DECIMAL(5,0)) * c.unit_cost AS DECIMAL(19,4)) AS profit,
         CASE WHEN m.order_landed_at IS NULL THEN 'missing_order'
              WHEN m.product_id NOT IN (SELECT product_id FROM dim_product) THEN 'unknown_product'
              WHEN m.promotion_id IS NOT NULL AND m.promotion_id NOT IN (SELECT promotion_id FROM dim_promotion) THEN 'unknown_promotion'
              WHEN m.sales_person_id IS NOT NULL AND m.sales_person_id NOT IN (SELECT sales_person_id FROM dim_sales_person) THEN 'unknown_sales_person'
              WHEN m.units_sold IS NULL OR m.sale_price IS NULL THEN 'null_measure'
              WHEN c.n IS NULL THEN 'no_cost'
              WHEN c.n > 1 THEN 'many_costs'
              WHEN m.sales_order_date > DATE '2030-12-31' THEN 'outside_calendar'
         END AS reason
  FROM stream_matched m LEFT JOIN fact_sales_region r ON r.sales_region_id = m.sales_region_id
  LEFT JOIN cost_pair c ON c.product_id = m.product_id AND c.country_id = r.country_id
),
stream_fact_sales AS (
  SELECT l.line_item_id, l.date_order_id, l.sales_order_date, f.country_id, f.segment_id, l.sales_person_id,
         l.product_id, l.product_cost_id, l.promotion_id, f.sales_order_id, l.line_number, l.units_sold,
         l.sale_price, l.profit
  FROM (SELECT *, row_number() OVER (PARTITION BY line_item_id ORDER BY landed_at DESC) AS rn
        FROM stream_enriched WHERE reason IS NULL) l
  JOIN (SELECT *, row_number() OVER (PARTITION BY line_item_id ORDER BY landed_at) AS rn
        FROM stream_enriched WHERE reason IS NULL) f ON f.line_item_id = l.line_item_id AND f.rn = 1
  WHERE l.rn = 1
)
