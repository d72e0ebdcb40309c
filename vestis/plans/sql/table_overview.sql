-- Rows, columns, key candidate and role of each source table.
SELECT 'store_customers' AS table_name, (SELECT count(*) FROM store_customers) AS row_count, 4 AS column_count,
       'customer_id' AS key_candidate, 'Dimension source' AS dwh_role
UNION ALL SELECT 'store_products', (SELECT count(*) FROM store_products), 9, 'product_id', 'Dimension source'
UNION ALL SELECT 'store_orders', (SELECT count(*) FROM store_orders), 9, 'sale_id', 'Fact source'
UNION ALL SELECT 'store_order_lines', (SELECT count(*) FROM store_order_lines), 15, 'item_id', 'Fact source'
UNION ALL SELECT 'store_stock', (SELECT count(*) FROM store_stock), 3, 'product_id + country', 'Inventory snapshot source'
UNION ALL SELECT 'store_campaigns', (SELECT count(*) FROM store_campaigns), 7, 'campaign_id', 'Campaign source'
UNION ALL SELECT 'store_channels', (SELECT count(*) FROM store_channels), 2, 'channel', 'Lookup source'
