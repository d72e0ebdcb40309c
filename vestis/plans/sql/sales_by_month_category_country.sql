-- over star_schema
SELECT d.year_number, d.month_number, p.category, g.country, CAST(sum(f.gross_amount) AS DECIMAL(24,2)) AS total_gross, CAST(sum(f.discount_amount) AS DECIMAL(24,2)) AS total_discount, CAST(sum(f.net_amount) AS DECIMAL(24,2)) AS total_net, CAST(sum(f.gross_profit) AS DECIMAL(24,2)) AS total_profit FROM fact_sales f JOIN dim_date d ON d.date_key = f.sale_date_key JOIN dim_product p ON p.product_key = f.product_key JOIN dim_customer c ON c.customer_key = f.customer_key JOIN dim_geography g ON g.geography_key = c.geography_key GROUP BY 1, 2, 3, 4
