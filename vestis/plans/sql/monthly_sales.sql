-- over star_schema
SELECT year_number, month_number, printf('%04d-%02d', year_number, month_number) AS label, CAST(sum(net_amount) AS DECIMAL(24,2)) AS revenue, count(DISTINCT sale_id) AS orders, CAST(sum(quantity) AS BIGINT) AS quantity, min(full_date) AS first_date, max(full_date) AS last_date, count(DISTINCT full_date) AS active_days FROM sales_wide WHERE year_number IS NOT NULL AND month_number IS NOT NULL GROUP BY 1, 2
