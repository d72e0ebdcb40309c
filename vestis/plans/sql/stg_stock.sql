-- over star_schema
SELECT country, product_id, stock_quantity, validation_errors = '' AS is_valid, validation_errors FROM stg_stock_v
