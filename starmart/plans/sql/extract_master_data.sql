SELECT * FROM sales_person
