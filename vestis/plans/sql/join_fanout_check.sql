-- over star_schema
SELECT (SELECT count(*) FROM fact_sales) AS base_rows, count(*) AS joined_rows, (SELECT count(*) FROM fact_sales) <> count(*) AS fans_out FROM fact_sales f JOIN dim_date d ON d.date_key = f.sale_date_key JOIN dim_customer c ON c.customer_key = f.customer_key JOIN dim_geography g ON g.geography_key = c.geography_key JOIN dim_product p ON p.product_key = f.product_key JOIN dim_channel ch ON ch.channel_key = f.channel_key LEFT JOIN dim_campaign m ON m.campaign_key = f.campaign_key
