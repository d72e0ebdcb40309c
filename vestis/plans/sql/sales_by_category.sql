-- over star_schema
SELECT category, CAST(sum(net_amount) AS DECIMAL(24,2)) AS revenue, CAST(sum(gross_profit) AS DECIMAL(24,2)) AS profit, CAST(sum(quantity) AS BIGINT) AS quantity, count(DISTINCT sale_id) AS orders, CAST(avg(discount_percent) AS DOUBLE) AS avg_discount, CAST(sum(gross_profit) AS DOUBLE) / nullif(CAST(sum(net_amount) AS DOUBLE), 0) AS margin FROM sales_wide WHERE category IS NOT NULL GROUP BY 1
