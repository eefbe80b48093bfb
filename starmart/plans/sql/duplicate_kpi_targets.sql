SELECT sales_region_id, sales_year, list_sort(list(kpi_id)) AS kpi_ids, CAST(sum(kpi) AS DECIMAL(38,4)) AS total_kpi
FROM sales_kpi GROUP BY ALL HAVING count(*) > 1
