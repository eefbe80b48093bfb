-- with: earlier_load_tables
SELECT * FROM t2_fact
