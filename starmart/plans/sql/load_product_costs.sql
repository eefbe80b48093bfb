SELECT * FROM fact_product_cost
