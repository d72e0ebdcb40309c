-- over star_schema
SELECT item_id, sale_id, product_id, quantity, original_price, unit_price, discount_applied, discount_percent, is_discounted, item_total, sale_date, channel, channel_campaigns, source_file, loaded_at, validation_errors = '' AS is_valid, validation_errors FROM stg_order_lines_v
