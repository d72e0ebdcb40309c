-- over star_schema
SELECT campaign_id, campaign_name, start_date, end_date, channel, discount_type, discount_value_raw, discount_percent_value, discount_amount_value, validation_errors = '' AS is_valid, validation_errors FROM stg_campaigns
