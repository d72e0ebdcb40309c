-- over star_schema
SELECT p.product_id, p.product_name, g.country, CAST(s.total_sold AS BIGINT) AS total_sold, CAST(i.current_stock AS BIGINT) AS current_stock, CAST(i.current_stock - s.total_sold AS BIGINT) AS stock_diff FROM (SELECT f.product_key, c.geography_key, sum(f.quantity) AS total_sold FROM fact_sales f JOIN dim_customer c ON c.customer_key = f.customer_key GROUP BY 1, 2) s JOIN (SELECT product_key, geography_key, max(stock_quantity) AS current_stock FROM fact_inventory GROUP BY 1, 2) i ON i.product_key = s.product_key AND i.geography_key = s.geography_key JOIN dim_product p ON p.product_key = s.product_key JOIN dim_geography g ON g.geography_key = s.geography_key WHERE i.current_stock - s.total_sold < 10
