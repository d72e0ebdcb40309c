-- over star_schema
SELECT channel_name, CAST(sum(net_amount) AS DECIMAL(24,2)) AS revenue, CAST(sum(gross_profit) AS DECIMAL(24,2)) AS profit, count(DISTINCT sale_id) AS orders, CAST(sum(quantity) AS BIGINT) AS quantity, CAST(sum(net_amount) AS DOUBLE) / nullif(count(DISTINCT sale_id), 0) AS aov, CAST(sum(gross_profit) AS DOUBLE) / nullif(CAST(sum(net_amount) AS DOUBLE), 0) AS margin, CAST(avg(discount_percent) AS DOUBLE) AS avg_discount FROM sales_wide WHERE channel_name IS NOT NULL GROUP BY 1
