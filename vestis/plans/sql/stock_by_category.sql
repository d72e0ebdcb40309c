-- over star_schema
SELECT category, CAST(sum(stock_quantity) AS BIGINT) AS total_stock, avg(stock_quantity) AS avg_stock, count(DISTINCT product_id) AS products FROM inventory_wide WHERE category IS NOT NULL GROUP BY 1
