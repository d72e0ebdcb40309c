-- Orders per number of landed lines (sale_id present).
SELECT lines_per_order, count(*) AS orders
FROM (SELECT sale_id, count(*) AS lines_per_order FROM store_order_lines WHERE sale_id IS NOT NULL GROUP BY sale_id)
GROUP BY lines_per_order
