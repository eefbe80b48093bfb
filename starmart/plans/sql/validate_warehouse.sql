-- Every rule of the ten warehouse tables, counted over the tables a first load builds.
SELECT 'dim_date' AS table_name, 'primary_key' AS rule, 'date_id' AS column_name, coalesce(sum(n) FILTER (WHERE k IS NULL OR n > 1), 0) AS violations FROM (SELECT date_id AS k, count(*) AS n FROM dim_date GROUP BY 1)
UNION ALL SELECT 'dim_date', 'unique', 'full_date', coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM (SELECT full_date AS k, count(*) AS n FROM dim_date WHERE full_date IS NOT NULL GROUP BY 1)
UNION ALL SELECT 'dim_date', 'not_null', 'full_date', count(*) FILTER (WHERE full_date IS NULL) FROM dim_date
UNION ALL SELECT 'dim_date', 'not_null', 'day_number_of_week', count(*) FILTER (WHERE day_number_of_week IS NULL) FROM dim_date
UNION ALL SELECT 'dim_date', 'not_null', 'english_day_name', count(*) FILTER (WHERE english_day_name IS NULL) FROM dim_date
UNION ALL SELECT 'dim_date', 'not_null', 'spanish_day_name', count(*) FILTER (WHERE spanish_day_name IS NULL) FROM dim_date
UNION ALL SELECT 'dim_date', 'not_null', 'french_day_name', count(*) FILTER (WHERE french_day_name IS NULL) FROM dim_date
UNION ALL SELECT 'dim_date', 'not_null', 'german_day_name', count(*) FILTER (WHERE german_day_name IS NULL) FROM dim_date
UNION ALL SELECT 'dim_date', 'not_null', 'day_name_abbr', count(*) FILTER (WHERE day_name_abbr IS NULL) FROM dim_date
UNION ALL SELECT 'dim_date', 'not_null', 'month_number', count(*) FILTER (WHERE month_number IS NULL) FROM dim_date
UNION ALL SELECT 'dim_date', 'not_null', 'english_month_name', count(*) FILTER (WHERE english_month_name IS NULL) FROM dim_date
UNION ALL SELECT 'dim_date', 'not_null', 'spanish_month_name', count(*) FILTER (WHERE spanish_month_name IS NULL) FROM dim_date
UNION ALL SELECT 'dim_date', 'not_null', 'french_month_name', count(*) FILTER (WHERE french_month_name IS NULL) FROM dim_date
UNION ALL SELECT 'dim_date', 'not_null', 'german_month_name', count(*) FILTER (WHERE german_month_name IS NULL) FROM dim_date
UNION ALL SELECT 'dim_date', 'not_null', 'month_name_abbr', count(*) FILTER (WHERE month_name_abbr IS NULL) FROM dim_date
UNION ALL SELECT 'dim_date', 'not_null', 'calendar_year', count(*) FILTER (WHERE calendar_year IS NULL) FROM dim_date
UNION ALL SELECT 'dim_date', 'not_null', 'calendar_quarter', count(*) FILTER (WHERE calendar_quarter IS NULL) FROM dim_date
UNION ALL SELECT 'dim_date', 'not_null', 'calendar_semester', count(*) FILTER (WHERE calendar_semester IS NULL) FROM dim_date
UNION ALL SELECT 'dim_date', 'length', 'english_day_name', count(*) FILTER (WHERE length(english_day_name) > 10) FROM dim_date
UNION ALL SELECT 'dim_date', 'length', 'spanish_day_name', count(*) FILTER (WHERE length(spanish_day_name) > 10) FROM dim_date
UNION ALL SELECT 'dim_date', 'length', 'french_day_name', count(*) FILTER (WHERE length(french_day_name) > 10) FROM dim_date
UNION ALL SELECT 'dim_date', 'length', 'german_day_name', count(*) FILTER (WHERE length(german_day_name) > 10) FROM dim_date
UNION ALL SELECT 'dim_date', 'length', 'day_name_abbr', count(*) FILTER (WHERE length(day_name_abbr) > 3) FROM dim_date
UNION ALL SELECT 'dim_date', 'length', 'english_month_name', count(*) FILTER (WHERE length(english_month_name) > 10) FROM dim_date
UNION ALL SELECT 'dim_date', 'length', 'spanish_month_name', count(*) FILTER (WHERE length(spanish_month_name) > 10) FROM dim_date
UNION ALL SELECT 'dim_date', 'length', 'french_month_name', count(*) FILTER (WHERE length(french_month_name) > 10) FROM dim_date
UNION ALL SELECT 'dim_date', 'length', 'german_month_name', count(*) FILTER (WHERE length(german_month_name) > 10) FROM dim_date
UNION ALL SELECT 'dim_date', 'length', 'month_name_abbr', count(*) FILTER (WHERE length(month_name_abbr) > 3) FROM dim_date
UNION ALL SELECT 'dim_country' AS table_name, 'primary_key' AS rule, 'country_id' AS column_name, coalesce(sum(n) FILTER (WHERE k IS NULL OR n > 1), 0) AS violations FROM (SELECT country_id AS k, count(*) AS n FROM dim_country GROUP BY 1)
UNION ALL SELECT 'dim_country', 'unique', 'country_name', coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM (SELECT lower(rtrim(country_name)) AS k, count(*) AS n FROM dim_country WHERE country_name IS NOT NULL GROUP BY 1)
UNION ALL SELECT 'dim_country', 'not_null', 'country_name', count(*) FILTER (WHERE country_name IS NULL) FROM dim_country
UNION ALL SELECT 'dim_country', 'length', 'country_name', count(*) FILTER (WHERE length(country_name) > 28) FROM dim_country
UNION ALL SELECT 'dim_segment' AS table_name, 'primary_key' AS rule, 'segment_id' AS column_name, coalesce(sum(n) FILTER (WHERE k IS NULL OR n > 1), 0) AS violations FROM (SELECT segment_id AS k, count(*) AS n FROM dim_segment GROUP BY 1)
UNION ALL SELECT 'dim_segment', 'unique', 'segment_name', coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM (SELECT lower(rtrim(segment_name)) AS k, count(*) AS n FROM dim_segment WHERE segment_name IS NOT NULL GROUP BY 1)
UNION ALL SELECT 'dim_segment', 'not_null', 'segment_name', count(*) FILTER (WHERE segment_name IS NULL) FROM dim_segment
UNION ALL SELECT 'dim_segment', 'length', 'segment_name', count(*) FILTER (WHERE length(segment_name) > 28) FROM dim_segment
UNION ALL SELECT 'dim_product' AS table_name, 'primary_key' AS rule, 'product_id' AS column_name, coalesce(sum(n) FILTER (WHERE k IS NULL OR n > 1), 0) AS violations FROM (SELECT product_id AS k, count(*) AS n FROM dim_product GROUP BY 1)
UNION ALL SELECT 'dim_product', 'unique', 'product_name', coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM (SELECT lower(rtrim(product_name)) AS k, count(*) AS n FROM dim_product WHERE product_name IS NOT NULL GROUP BY 1)
UNION ALL SELECT 'dim_product', 'not_null', 'product_name', count(*) FILTER (WHERE product_name IS NULL) FROM dim_product
UNION ALL SELECT 'dim_product', 'length', 'product_name', count(*) FILTER (WHERE length(product_name) > 12) FROM dim_product
UNION ALL SELECT 'dim_sales_person' AS table_name, 'primary_key' AS rule, 'sales_person_id' AS column_name, coalesce(sum(n) FILTER (WHERE k IS NULL OR n > 1), 0) AS violations FROM (SELECT sales_person_id AS k, count(*) AS n FROM dim_sales_person GROUP BY 1)
UNION ALL SELECT 'dim_sales_person', 'not_null', 'first_name', count(*) FILTER (WHERE first_name IS NULL) FROM dim_sales_person
UNION ALL SELECT 'dim_sales_person', 'not_null', 'last_name', count(*) FILTER (WHERE last_name IS NULL) FROM dim_sales_person
UNION ALL SELECT 'dim_sales_person', 'length', 'first_name', count(*) FILTER (WHERE length(first_name) > 32) FROM dim_sales_person
UNION ALL SELECT 'dim_sales_person', 'length', 'last_name', count(*) FILTER (WHERE length(last_name) > 32) FROM dim_sales_person
UNION ALL SELECT 'dim_promotion' AS table_name, 'primary_key' AS rule, 'promotion_id' AS column_name, coalesce(sum(n) FILTER (WHERE k IS NULL OR n > 1), 0) AS violations FROM (SELECT promotion_id AS k, count(*) AS n FROM dim_promotion GROUP BY 1)
UNION ALL SELECT 'dim_promotion', 'foreign_key', 'product_id', count(*) FILTER (WHERE c.product_id IS NOT NULL AND c.product_id NOT IN (SELECT product_id FROM dim_product)) FROM dim_promotion c
UNION ALL SELECT 'fact_sales_region' AS table_name, 'primary_key' AS rule, 'sales_region_id' AS column_name, coalesce(sum(n) FILTER (WHERE k IS NULL OR n > 1), 0) AS violations FROM (SELECT sales_region_id AS k, count(*) AS n FROM fact_sales_region GROUP BY 1)
UNION ALL SELECT 'fact_sales_region', 'foreign_key', 'country_id', count(*) FILTER (WHERE c.country_id IS NOT NULL AND c.country_id NOT IN (SELECT country_id FROM dim_country)) FROM fact_sales_region c
UNION ALL SELECT 'fact_sales_region', 'foreign_key', 'segment_id', count(*) FILTER (WHERE c.segment_id IS NOT NULL AND c.segment_id NOT IN (SELECT segment_id FROM dim_segment)) FROM fact_sales_region c
UNION ALL SELECT 'fact_sales_region', 'foreign_key', 'sales_person_id', count(*) FILTER (WHERE c.sales_person_id IS NOT NULL AND c.sales_person_id NOT IN (SELECT sales_person_id FROM dim_sales_person)) FROM fact_sales_region c
UNION ALL SELECT 'fact_kpi' AS table_name, 'primary_key' AS rule, 'kpi_id' AS column_name, coalesce(sum(n) FILTER (WHERE k IS NULL OR n > 1), 0) AS violations FROM (SELECT kpi_id AS k, count(*) AS n FROM fact_kpi GROUP BY 1)
UNION ALL SELECT 'fact_kpi', 'not_null', 'sales_year', count(*) FILTER (WHERE sales_year IS NULL) FROM fact_kpi
UNION ALL SELECT 'fact_kpi', 'not_null', 'kpi', count(*) FILTER (WHERE kpi IS NULL) FROM fact_kpi
UNION ALL SELECT 'fact_kpi', 'foreign_key', 'sales_person_id', count(*) FILTER (WHERE c.sales_person_id IS NOT NULL AND c.sales_person_id NOT IN (SELECT sales_person_id FROM dim_sales_person)) FROM fact_kpi c
UNION ALL SELECT 'fact_kpi', 'foreign_key', 'country_id', count(*) FILTER (WHERE c.country_id IS NOT NULL AND c.country_id NOT IN (SELECT country_id FROM dim_country)) FROM fact_kpi c
UNION ALL SELECT 'fact_kpi', 'foreign_key', 'segment_id', count(*) FILTER (WHERE c.segment_id IS NOT NULL AND c.segment_id NOT IN (SELECT segment_id FROM dim_segment)) FROM fact_kpi c
UNION ALL SELECT 'fact_product_cost' AS table_name, 'primary_key' AS rule, 'product_cost_id' AS column_name, coalesce(sum(n) FILTER (WHERE k IS NULL OR n > 1), 0) AS violations FROM (SELECT product_cost_id AS k, count(*) AS n FROM fact_product_cost GROUP BY 1)
UNION ALL SELECT 'fact_product_cost', 'not_null', 'manufacturing_price', count(*) FILTER (WHERE manufacturing_price IS NULL) FROM fact_product_cost
UNION ALL SELECT 'fact_product_cost', 'not_null', 'rrp', count(*) FILTER (WHERE rrp IS NULL) FROM fact_product_cost
UNION ALL SELECT 'fact_product_cost', 'foreign_key', 'country_id', count(*) FILTER (WHERE c.country_id IS NOT NULL AND c.country_id NOT IN (SELECT country_id FROM dim_country)) FROM fact_product_cost c
UNION ALL SELECT 'fact_product_cost', 'foreign_key', 'product_id', count(*) FILTER (WHERE c.product_id IS NOT NULL AND c.product_id NOT IN (SELECT product_id FROM dim_product)) FROM fact_product_cost c
UNION ALL SELECT 'fact_sales' AS table_name, 'primary_key' AS rule, 'line_item_id' AS column_name, coalesce(sum(n) FILTER (WHERE k IS NULL OR n > 1), 0) AS violations FROM (SELECT line_item_id AS k, count(*) AS n FROM fact_sales GROUP BY 1)
UNION ALL SELECT 'fact_sales', 'not_null', 'sales_order_date', count(*) FILTER (WHERE sales_order_date IS NULL) FROM fact_sales
UNION ALL SELECT 'fact_sales', 'not_null', 'sales_order_id', count(*) FILTER (WHERE sales_order_id IS NULL) FROM fact_sales
UNION ALL SELECT 'fact_sales', 'not_null', 'line_number', count(*) FILTER (WHERE line_number IS NULL) FROM fact_sales
UNION ALL SELECT 'fact_sales', 'not_null', 'units_sold', count(*) FILTER (WHERE units_sold IS NULL) FROM fact_sales
UNION ALL SELECT 'fact_sales', 'not_null', 'sale_price', count(*) FILTER (WHERE sale_price IS NULL) FROM fact_sales
UNION ALL SELECT 'fact_sales', 'not_null', 'profit', count(*) FILTER (WHERE profit IS NULL) FROM fact_sales
UNION ALL SELECT 'fact_sales', 'foreign_key', 'date_order_id', count(*) FILTER (WHERE c.date_order_id IS NOT NULL AND c.date_order_id NOT IN (SELECT date_id FROM dim_date)) FROM fact_sales c
UNION ALL SELECT 'fact_sales', 'foreign_key', 'country_id', count(*) FILTER (WHERE c.country_id IS NOT NULL AND c.country_id NOT IN (SELECT country_id FROM dim_country)) FROM fact_sales c
UNION ALL SELECT 'fact_sales', 'foreign_key', 'segment_id', count(*) FILTER (WHERE c.segment_id IS NOT NULL AND c.segment_id NOT IN (SELECT segment_id FROM dim_segment)) FROM fact_sales c
UNION ALL SELECT 'fact_sales', 'foreign_key', 'sales_person_id', count(*) FILTER (WHERE c.sales_person_id IS NOT NULL AND c.sales_person_id NOT IN (SELECT sales_person_id FROM dim_sales_person)) FROM fact_sales c
UNION ALL SELECT 'fact_sales', 'foreign_key', 'product_id', count(*) FILTER (WHERE c.product_id IS NOT NULL AND c.product_id NOT IN (SELECT product_id FROM dim_product)) FROM fact_sales c
UNION ALL SELECT 'fact_sales', 'foreign_key', 'product_cost_id', count(*) FILTER (WHERE c.product_cost_id IS NOT NULL AND c.product_cost_id NOT IN (SELECT product_cost_id FROM fact_product_cost)) FROM fact_sales c
UNION ALL SELECT 'fact_sales', 'foreign_key', 'promotion_id', count(*) FILTER (WHERE c.promotion_id IS NOT NULL AND c.promotion_id NOT IN (SELECT promotion_id FROM dim_promotion)) FROM fact_sales c
