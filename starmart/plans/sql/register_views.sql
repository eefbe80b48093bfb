SELECT 'dim_date' AS name, 'table' AS kind, count(*) AS rows FROM dim_date
UNION ALL SELECT 'dim_country', 'table', count(*) FROM dim_country
UNION ALL SELECT 'dim_segment', 'table', count(*) FROM dim_segment
UNION ALL SELECT 'dim_product', 'table', count(*) FROM dim_product
UNION ALL SELECT 'dim_sales_person', 'table', count(*) FROM dim_sales_person
UNION ALL SELECT 'dim_promotion', 'table', count(*) FROM dim_promotion
UNION ALL SELECT 'fact_sales_region', 'table', count(*) FROM fact_sales_region
UNION ALL SELECT 'fact_kpi', 'table', count(*) FROM fact_kpi
UNION ALL SELECT 'fact_product_cost', 'table', count(*) FROM fact_product_cost
UNION ALL SELECT 'fact_sales', 'table', count(*) FROM fact_sales
UNION ALL SELECT 'total_yearly_sales', 'report', count(*) FROM total_yearly_sales
UNION ALL SELECT 'total_yearly_kpi', 'report', count(*) FROM total_yearly_kpi
