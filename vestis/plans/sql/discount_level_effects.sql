-- over star_schema
SELECT discount_percent, avg(quantity) AS avg_quantity, CAST(sum(quantity) AS BIGINT) AS total_quantity, avg(line_margin) AS avg_margin, count(*) AS lines FROM sales_wide WHERE discount_percent IS NOT NULL GROUP BY 1
