SELECT CAST(s.calendar_year AS INTEGER) AS calendar_year, s.source_lines, s.source_sales,
       coalesce(f.fact_lines, 0) AS fact_lines, CAST(coalesce(f.fact_sales, 0) AS DECIMAL(38,4)) AS fact_sales,
       coalesce(r.rejected_lines, 0) AS rejected_lines
FROM (SELECT year(o.sales_order_date) AS calendar_year, count(*) AS source_lines,
             CAST(coalesce(sum(l.sale_price), 0) AS DECIMAL(38,4)) AS source_sales
      FROM staged_line l JOIN staged_order o ON o.sales_order_id = l.sales_order_id GROUP BY 1) s
LEFT JOIN (SELECT year(sales_order_date) AS calendar_year, count(*) AS fact_lines, sum(sale_price) AS fact_sales
           FROM fact_sales GROUP BY 1) f ON f.calendar_year = s.calendar_year
LEFT JOIN (SELECT year(o.sales_order_date) AS calendar_year, count(*) AS rejected_lines
           FROM rejected_fact_sales r JOIN staged_order o ON o.sales_order_id = r.sales_order_id GROUP BY 1) r
  ON r.calendar_year = s.calendar_year
