-- over star_schema
SELECT sale_id, channel, is_discounted, total_amount, sale_date, customer_id, country, source_file, loaded_at, validation_errors = '' AS is_valid, validation_errors FROM stg_orders_v
