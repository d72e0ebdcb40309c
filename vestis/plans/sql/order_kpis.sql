-- over star_schema
SELECT CAST(coalesce(sum(total_amount), 0) AS DECIMAL(24,2)) AS revenue, count(*) AS orders, CAST(sum(total_amount) AS DOUBLE) / nullif(count(*), 0) AS aov FROM fact_order
