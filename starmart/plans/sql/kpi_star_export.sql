SELECT k.kpi_id, k.sales_year, c.country_name, s.segment_name, p.first_name || ' ' || p.last_name AS full_name, k.kpi
FROM fact_kpi k LEFT JOIN dim_country c ON c.country_id = k.country_id
LEFT JOIN dim_segment s ON s.segment_id = k.segment_id
LEFT JOIN dim_sales_person p ON p.sales_person_id = k.sales_person_id
