SELECT * FROM sales_kpi WHERE sales_year >= 2015
