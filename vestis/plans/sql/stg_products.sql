-- over star_schema
SELECT product_id, product_name, category, brand, color, size, catalog_price, cost_price, gender, validation_errors = '' AS is_valid, validation_errors FROM stg_products_v
