-- over star_schema
SELECT f.item_id, f.sale_id, lc.channel_name AS line_channel, m.campaign_name, cc.channel_name AS campaign_channel FROM fact_sales f JOIN dim_campaign m ON m.campaign_key = f.campaign_key LEFT JOIN dim_channel lc ON lc.channel_key = f.channel_key LEFT JOIN dim_channel cc ON cc.channel_key = m.channel_key WHERE m.channel_key IS NOT NULL AND f.channel_key <> m.channel_key
