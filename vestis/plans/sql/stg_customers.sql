-- over star_schema
SELECT customer_id, country, age_range, signup_date, validation_errors = '' AS is_valid, validation_errors FROM stg_customers_v
