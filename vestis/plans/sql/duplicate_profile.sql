-- Rows whose natural key (profiling NULLs, NULL equal to NULL) occurs twice or more.
WITH stock AS (
  SELECT product_id,
         CASE WHEN country = '' OR country IN ('NA','N/A','n/a','NaN','nan','NULL','null','None') THEN NULL ELSE country END AS country
  FROM store_stock),
d AS (
  SELECT 'store_customers' AS table_name, 'customer_id' AS key_checked, n FROM (SELECT count(*) AS n FROM store_customers GROUP BY customer_id)
  UNION ALL SELECT 'store_products', 'product_id', n FROM (SELECT count(*) AS n FROM store_products GROUP BY product_id)
  UNION ALL SELECT 'store_orders', 'sale_id', n FROM (SELECT count(*) AS n FROM store_orders GROUP BY sale_id)
  UNION ALL SELECT 'store_order_lines', 'item_id', n FROM (SELECT count(*) AS n FROM store_order_lines GROUP BY item_id)
  UNION ALL SELECT 'store_campaigns', 'campaign_id', n FROM (SELECT count(*) AS n FROM store_campaigns GROUP BY campaign_id)
  UNION ALL SELECT 'store_stock', 'product_id + country', n FROM (SELECT count(*) AS n FROM stock GROUP BY product_id, country))
SELECT table_name, key_checked, coalesce(sum(n) FILTER (WHERE n >= 2), 0) AS duplicate_rows,
       coalesce(sum(n) FILTER (WHERE n >= 2), 0) / sum(n) AS duplicate_rate
FROM d GROUP BY table_name, key_checked
