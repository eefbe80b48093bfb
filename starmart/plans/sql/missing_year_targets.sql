SELECT * FROM (
  SELECT y.calendar_year, y.sales_lines,
         (SELECT count(*) FROM fact_kpi k WHERE k.sales_year = y.calendar_year) AS kpi_rows,
         (SELECT count(*) FROM dim_promotion p WHERE p.promotion_year = y.calendar_year) AS promotion_rows
  FROM (SELECT CAST(year(sales_order_date) AS INTEGER) AS calendar_year, count(*) AS sales_lines FROM fact_sales GROUP BY 1) y)
WHERE kpi_rows = 0 OR promotion_rows = 0
