-- over star_schema
SELECT a.channel_name, b.is_discounted, coalesce(n.lines, 0) AS lines FROM (SELECT DISTINCT channel_name FROM sales_wide) a CROSS JOIN (SELECT DISTINCT is_discounted FROM sales_wide) b LEFT JOIN (SELECT channel_name, is_discounted, count(*) AS lines FROM sales_wide GROUP BY 1, 2) n ON n.channel_name IS NOT DISTINCT FROM a.channel_name AND n.is_discounted IS NOT DISTINCT FROM b.is_discounted
