-- over star_schema
SELECT CAST(row_number() OVER (ORDER BY total_stock DESC, product_id) AS INTEGER) AS position, product_id, product_name, total_stock, avg_stock FROM (SELECT product_id, first(product_name) AS product_name, CAST(sum(stock_quantity) AS BIGINT) AS total_stock, avg(stock_quantity) AS avg_stock FROM inventory_wide GROUP BY 1) ORDER BY total_stock DESC, product_id LIMIT 10
