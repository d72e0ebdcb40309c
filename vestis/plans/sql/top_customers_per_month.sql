-- over star_schema
SELECT customer_id, year_number, month_number, customer_revenue, revenue_rank FROM (SELECT c.customer_id, d.year_number, d.month_number, CAST(sum(f.net_amount) AS DECIMAL(24,2)) AS customer_revenue, CAST(rank() OVER (PARTITION BY d.year_number, d.month_number ORDER BY sum(f.net_amount) DESC) AS INTEGER) AS revenue_rank FROM fact_sales f JOIN dim_date d ON d.date_key = f.sale_date_key JOIN dim_customer c ON c.customer_key = f.customer_key GROUP BY 1, 2, 3) WHERE revenue_rank <= 10
