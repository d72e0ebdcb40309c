-- over star_schema
SELECT g.country, CAST(sum(i.stock_quantity) AS BIGINT) AS total_stock, avg(i.stock_quantity) AS avg_stock, count(DISTINCT p.product_id) AS products FROM fact_inventory i JOIN dim_product p ON p.product_key = i.product_key JOIN dim_geography g ON g.geography_key = i.geography_key WHERE g.country IS NOT NULL GROUP BY 1
