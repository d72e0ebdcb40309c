-- Grain checks; profiling treats '' and NA tokens as NULL.
WITH stock AS (
  SELECT product_id,
         CASE WHEN country = '' OR country IN ('NA','N/A','n/a','NaN','nan','NULL','null','None') THEN NULL ELSE country END AS country
  FROM store_stock)
SELECT 'store_orders' AS table_name, 'sale_id' AS key_columns, count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT sale_id FROM store_orders)) AS distinct_keys,
       count(*) FILTER (WHERE sale_id IS NULL) AS null_key_rows,
       (SELECT count(*) FROM (SELECT DISTINCT sale_id FROM store_orders)) = count(*)
         AND count(*) FILTER (WHERE sale_id IS NULL) = 0 AS is_unique
FROM store_orders
UNION ALL
SELECT 'store_order_lines', 'item_id', count(*),
       (SELECT count(*) FROM (SELECT DISTINCT item_id FROM store_order_lines)),
       count(*) FILTER (WHERE item_id IS NULL),
       (SELECT count(*) FROM (SELECT DISTINCT item_id FROM store_order_lines)) = count(*)
         AND count(*) FILTER (WHERE item_id IS NULL) = 0
FROM store_order_lines
UNION ALL
SELECT 'store_stock', 'product_id, country', count(*),
       (SELECT count(*) FROM (SELECT DISTINCT product_id, country FROM stock)),
       count(*) FILTER (WHERE product_id IS NULL OR country IS NULL),
       (SELECT count(*) FROM (SELECT DISTINCT product_id, country FROM stock)) = count(*)
         AND count(*) FILTER (WHERE product_id IS NULL OR country IS NULL) = 0
FROM stock
