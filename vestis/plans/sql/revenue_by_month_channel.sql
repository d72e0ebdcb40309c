-- over star_schema
SELECT d.year_number, d.month_number, c.channel_name, CAST(sum(f.total_amount) AS DECIMAL(24,2)) AS revenue, CAST(sum(f.order_count) AS BIGINT) AS orders FROM fact_order f JOIN dim_date d ON d.date_key = f.sale_date_key JOIN dim_channel c ON c.channel_key = f.channel_key GROUP BY 1, 2, 3
