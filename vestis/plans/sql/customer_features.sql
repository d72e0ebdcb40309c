-- over star_schema
SELECT * FROM customer_features
