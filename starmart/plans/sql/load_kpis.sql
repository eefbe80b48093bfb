SELECT * FROM fact_kpi
