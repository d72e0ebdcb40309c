-- over star_schema
SELECT coalesce(d.campaign_name, 'No Campaign / Unmapped') AS campaign_name, count(*) AS line_items, CAST(sum(f.net_amount) AS DECIMAL(24,2)) AS revenue, CAST(sum(f.gross_profit) AS DECIMAL(24,2)) AS gross_profit FROM fact_sales f LEFT JOIN dim_campaign d ON d.campaign_key = f.campaign_key GROUP BY 1
