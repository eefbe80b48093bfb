SELECT * FROM fact_sales_region
