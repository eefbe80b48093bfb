-- with: earlier_load_tables
SELECT * FROM w_fact
