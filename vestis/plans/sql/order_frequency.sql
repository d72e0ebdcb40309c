-- over star_schema
SELECT count(*) AS active, (SELECT count(*) FROM dim_customer WHERE customer_key NOT IN (SELECT customer_key FROM fact_order)) AS inactive, count(*) FILTER (WHERE n >= 2) AS repeat, CAST(count(*) FILTER (WHERE n >= 2) AS DOUBLE) / nullif(count(*), 0) AS repeat_share, max(n) AS max_orders FROM (SELECT customer_key, count(*) AS n FROM fact_order GROUP BY 1)
