-- over star_schema
SELECT item_id, sale_id, sale_date, channel_campaigns, campaign_key, match_count FROM attribution
