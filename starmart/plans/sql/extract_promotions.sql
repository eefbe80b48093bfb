SELECT * FROM promotion WHERE promotion_year >= 2015 OR promotion_year IS NULL
