-- Staging and star-schema tables recomputed in DuckDB from the landed sources.
-- Used as a prefix: the query files that start with "-- over star_schema" end it with their own SELECT.
WITH k AS (
  SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32)
         || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196)
         || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233)
         || chr(8239) || chr(8287) || chr(12288) AS ws),
src_customers AS (SELECT row_number() OVER () AS pos, * FROM store_customers),
src_products AS (SELECT row_number() OVER () AS pos, * FROM store_products),
src_campaigns AS (SELECT row_number() OVER () AS pos, * FROM store_campaigns),
src_channels AS (SELECT row_number() OVER () AS pos, * FROM store_channels),
c1 AS (
  SELECT pos, customer_id, nullif(trim(country, ws), '') AS country, nullif(trim(age_range, ws), '') AS age_range,
         nullif(trim(signup_date, ws), '') AS signup_txt
  FROM src_customers, k),
stg_customers AS (
  SELECT pos, customer_id,
         array_to_string(list_transform(regexp_extract_all(country, '(\p{L}+|[^\p{L}]+)'), lambda t: upper(t[1]) || lower(t[2:])), '') AS country,
         age_range,
         CASE WHEN regexp_full_match(signup_txt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(signup_txt, '%Y-%m-%d') AS DATE) END AS signup_date
  FROM c1),
stg_customers_v AS (
  SELECT *, customer_id IS NOT NULL AND country IS NOT NULL AND signup_date IS NOT NULL AS is_valid,
         concat_ws('; ', CASE WHEN customer_id IS NULL THEN 'invalid customer_id' END,
                   CASE WHEN country IS NULL THEN 'missing country' END,
                   CASE WHEN signup_date IS NULL THEN 'invalid signup_date' END) AS validation_errors
  FROM stg_customers),
p1 AS (
  SELECT pos, product_id, nullif(trim(product_name, ws), '') AS product_name,
         nullif(trim(category, ws), '') AS category, nullif(trim(brand, ws), '') AS brand,
         nullif(trim(color, ws), '') AS color, upper(nullif(trim(size, ws), '')) AS size,
         nullif(trim(catalog_price, ws), '') AS cat_txt, nullif(trim(cost_price, ws), '') AS cost_txt,
         nullif(trim(gender, ws), '') AS gender
  FROM src_products, k),
stg_products AS (
  SELECT pos, product_id, product_name,
         array_to_string(list_transform(regexp_extract_all(category, '(\p{L}+|[^\p{L}]+)'), lambda t: upper(t[1]) || lower(t[2:])), '') AS category,
         array_to_string(list_transform(regexp_extract_all(brand, '(\p{L}+|[^\p{L}]+)'), lambda t: upper(t[1]) || lower(t[2:])), '') AS brand,
         array_to_string(list_transform(regexp_extract_all(color, '(\p{L}+|[^\p{L}]+)'), lambda t: upper(t[1]) || lower(t[2:])), '') AS color,
         size,
         CASE WHEN regexp_full_match(cat_txt, '-?[0-9]+(\.[0-9]+)?') THEN CAST(cat_txt AS DECIMAL(12,2)) END AS catalog_price,
         CASE WHEN regexp_full_match(cost_txt, '-?[0-9]+(\.[0-9]+)?') THEN CAST(cost_txt AS DECIMAL(12,2)) END AS cost_price,
         array_to_string(list_transform(regexp_extract_all(gender, '(\p{L}+|[^\p{L}]+)'), lambda t: upper(t[1]) || lower(t[2:])), '') AS gender
  FROM p1),
stg_products_v AS (
  SELECT *,
         concat_ws('; ', CASE WHEN product_id IS NULL THEN 'invalid product_id' END,
                   CASE WHEN product_name IS NULL THEN 'missing product_name' END,
                   CASE WHEN coalesce(catalog_price <= 0, true) THEN 'catalog_price <= 0' END,
                   CASE WHEN coalesce(cost_price < 0, true) THEN 'cost_price < 0' END,
                   CASE WHEN coalesce(cost_price > catalog_price, false) THEN 'cost_price > catalog_price' END) AS validation_errors
  FROM stg_products),
o1 AS (
  SELECT sale_id, nullif(trim(channel, ws), '') AS channel, lower(nullif(trim(discounted, ws), '')) AS disc,
         nullif(trim(total_amount, ws), '') AS tot, nullif(trim(sale_date, ws), '') AS d,
         customer_id, nullif(trim(country, ws), '') AS country, source_file, loaded_at
  FROM store_orders, k),
stg_orders AS (
  SELECT sale_id, channel,
         CASE WHEN disc IN ('1', 'true', 't', 'yes') THEN true WHEN disc IN ('0', 'false', 'f', 'no') THEN false END AS is_discounted,
         CASE WHEN regexp_full_match(tot, '-?[0-9]+(\.[0-9]+)?') THEN CAST(tot AS DECIMAL(14,2)) END AS total_amount,
         CASE WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(d, '%Y-%m-%d') AS DATE) END AS sale_date,
         customer_id,
         array_to_string(list_transform(regexp_extract_all(country, '(\p{L}+|[^\p{L}]+)'), lambda t: upper(t[1]) || lower(t[2:])), '') AS country,
         source_file, loaded_at
  FROM o1),
stg_orders_v AS (
  SELECT *,
         concat_ws('; ', CASE WHEN sale_id IS NULL THEN 'invalid sale_id' END,
                   CASE WHEN channel IS NULL THEN 'missing channel' END,
                   CASE WHEN is_discounted IS NULL THEN 'invalid discounted' END,
                   CASE WHEN coalesce(total_amount < 0, true) THEN 'total_amount < 0' END,
                   CASE WHEN sale_date IS NULL THEN 'invalid sale_date' END,
                   CASE WHEN customer_id IS NULL THEN 'invalid customer_id' END,
                   CASE WHEN country IS NULL THEN 'missing country' END) AS validation_errors
  FROM stg_orders),
l1 AS (
  SELECT item_id, sale_id, product_id, nullif(trim(quantity, ws), '') AS q, nullif(trim(original_price, ws), '') AS op,
         nullif(trim(unit_price, ws), '') AS up, nullif(trim(discount_applied, ws), '') AS da,
         nullif(trim(replace(discount_percent, '%', ''), ws), '') AS dp, lower(nullif(trim(discounted, ws), '')) AS disc,
         nullif(trim(item_total, ws), '') AS it, nullif(trim(sale_date, ws), '') AS d,
         nullif(trim(channel, ws), '') AS channel, nullif(trim(channel_campaigns, ws), '') AS channel_campaigns,
         source_file, loaded_at
  FROM store_order_lines, k),
stg_order_lines AS (
  SELECT item_id, sale_id, product_id,
         CASE WHEN regexp_full_match(q, '-?[0-9]+(\.[0-9]+)?') AND CAST(q AS DECIMAL(38,8)) = floor(CAST(q AS DECIMAL(38,8)))
              THEN CAST(CAST(q AS DECIMAL(38,8)) AS BIGINT) END AS quantity,
         CASE WHEN regexp_full_match(op, '-?[0-9]+(\.[0-9]+)?') THEN CAST(op AS DECIMAL(12,2)) END AS original_price,
         CASE WHEN regexp_full_match(up, '-?[0-9]+(\.[0-9]+)?') THEN CAST(up AS DECIMAL(12,2)) END AS unit_price,
         CASE WHEN regexp_full_match(da, '-?[0-9]+(\.[0-9]+)?') THEN CAST(da AS DECIMAL(12,2)) END AS discount_applied,
         CASE WHEN regexp_full_match(dp, '-?[0-9]+(\.[0-9]+)?') THEN CAST(CAST(dp AS DECIMAL(38,8)) / 100 AS DECIMAL(9,4)) END AS discount_percent,
         CASE WHEN disc IN ('1', 'true', 't', 'yes') THEN true WHEN disc IN ('0', 'false', 'f', 'no') THEN false END AS is_discounted,
         CASE WHEN regexp_full_match(it, '-?[0-9]+(\.[0-9]+)?') THEN CAST(it AS DECIMAL(14,2)) END AS item_total,
         CASE WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(d, '%Y-%m-%d') AS DATE) END AS sale_date,
         channel, channel_campaigns, source_file, loaded_at
  FROM l1),
stg_order_lines_v AS (
  SELECT *,
         concat_ws('; ', CASE WHEN item_id IS NULL THEN 'invalid item_id' END,
                   CASE WHEN sale_id IS NULL THEN 'invalid sale_id' END,
                   CASE WHEN product_id IS NULL THEN 'invalid product_id' END,
                   CASE WHEN coalesce(quantity <= 0, true) THEN 'quantity <= 0' END,
                   CASE WHEN coalesce(original_price < 0, true) THEN 'original_price < 0' END,
                   CASE WHEN coalesce(unit_price < 0, true) THEN 'unit_price < 0' END,
                   CASE WHEN coalesce(discount_applied < 0, true) THEN 'discount_applied < 0' END,
                   CASE WHEN discount_percent IS NULL THEN 'invalid discount_percent' END,
                   CASE WHEN is_discounted IS NULL THEN 'invalid discounted' END,
                   CASE WHEN coalesce(item_total < 0, true) THEN 'item_total < 0' END,
                   CASE WHEN sale_date IS NULL THEN 'invalid sale_date' END) AS validation_errors
  FROM stg_order_lines),
s1 AS (
  SELECT nullif(trim(country, ws), '') AS country, product_id, nullif(trim(stock_quantity, ws), '') AS q
  FROM store_stock, k),
stg_stock AS (
  SELECT array_to_string(list_transform(regexp_extract_all(country, '(\p{L}+|[^\p{L}]+)'), lambda t: upper(t[1]) || lower(t[2:])), '') AS country,
         product_id,
         CASE WHEN regexp_full_match(q, '-?[0-9]+(\.[0-9]+)?') AND CAST(q AS DECIMAL(38,8)) = floor(CAST(q AS DECIMAL(38,8)))
              THEN CAST(CAST(q AS DECIMAL(38,8)) AS BIGINT) END AS stock_quantity
  FROM s1),
stg_stock_v AS (
  SELECT *,
         concat_ws('; ', CASE WHEN country IS NULL THEN 'missing country' END,
                   CASE WHEN product_id IS NULL THEN 'invalid product_id' END,
                   CASE WHEN coalesce(stock_quantity < 0, true) THEN 'stock_quantity < 0' END) AS validation_errors
  FROM stg_stock),
m1 AS (
  SELECT pos, campaign_id, nullif(trim(campaign_name, ws), '') AS campaign_name, nullif(trim(start_date, ws), '') AS sd,
         nullif(trim(end_date, ws), '') AS ed, nullif(trim(channel, ws), '') AS channel,
         nullif(trim(discount_type, ws), '') AS dt, nullif(trim(discount_value, ws), '') AS discount_value_raw,
         nullif(trim(replace(discount_value, '%', ''), ws), '') AS dv
  FROM src_campaigns, k),
m2 AS (
  SELECT pos, campaign_id, campaign_name,
         CASE WHEN regexp_full_match(sd, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(sd, '%Y-%m-%d') AS DATE) END AS start_date,
         CASE WHEN regexp_full_match(ed, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(ed, '%Y-%m-%d') AS DATE) END AS end_date,
         channel,
         array_to_string(list_transform(regexp_extract_all(dt, '(\p{L}+|[^\p{L}]+)'), lambda t: upper(t[1]) || lower(t[2:])), '') AS discount_type,
         discount_value_raw,
         CASE WHEN regexp_full_match(dv, '-?[0-9]+(\.[0-9]+)?') THEN CAST(dv AS DECIMAL(38,8)) END AS n
  FROM m1),
stg_campaigns AS (
  SELECT pos, campaign_id, campaign_name, start_date, end_date, channel, discount_type, discount_value_raw,
         CASE WHEN discount_type = 'Percentage' THEN CAST(n / 100 AS DECIMAL(9,4)) END AS discount_percent_value,
         CASE WHEN discount_type = 'Fixed' THEN CAST(n AS DECIMAL(12,2)) END AS discount_amount_value,
         concat_ws('; ', CASE WHEN campaign_id IS NULL THEN 'invalid campaign_id' END,
                   CASE WHEN campaign_name IS NULL THEN 'missing campaign_name' END,
                   CASE WHEN start_date IS NULL THEN 'invalid start_date' END,
                   CASE WHEN end_date IS NULL THEN 'invalid end_date' END,
                   CASE WHEN coalesce(start_date > end_date, false) THEN 'start_date > end_date' END,
                   CASE WHEN coalesce(discount_type NOT IN ('Percentage', 'Fixed'), true) THEN 'invalid discount_type' END,
                   CASE WHEN n IS NULL THEN 'invalid discount_value' END) AS validation_errors
  FROM m2),
stg_channels AS (
  SELECT pos, nullif(trim(channel, ws), '') AS channel, nullif(trim(description, ws), '') AS description
  FROM src_channels, k),
v_customers AS (SELECT * FROM stg_customers_v WHERE validation_errors = ''),
v_products AS (SELECT * FROM stg_products_v WHERE validation_errors = ''),
v_orders AS (SELECT * FROM stg_orders_v WHERE validation_errors = ''),
v_lines AS (SELECT * FROM stg_order_lines_v WHERE validation_errors = ''),
v_stock AS (SELECT * FROM stg_stock_v WHERE validation_errors = ''),
v_campaigns AS (SELECT * FROM stg_campaigns WHERE validation_errors = ''),
dim_date AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, CAST(d AS DATE) AS full_date,
         CAST(isodow(d) AS INTEGER) AS day_of_week, dayname(d) AS day_name, CAST(day(d) AS INTEGER) AS day_of_month,
         CAST(week(d) AS INTEGER) AS week_of_year, CAST(month(d) AS INTEGER) AS month_number, monthname(d) AS month_name,
         CAST(quarter(d) AS INTEGER) AS quarter_number, CAST(year(d) AS INTEGER) AS year_number, isodow(d) >= 6 AS is_weekend
  FROM (SELECT unnest(generate_series(
          (SELECT least(min(x), DATE '2025-07-01') FROM (SELECT signup_date AS x FROM stg_customers UNION ALL SELECT sale_date FROM stg_orders
             UNION ALL SELECT sale_date FROM stg_order_lines UNION ALL SELECT start_date FROM stg_campaigns UNION ALL SELECT end_date FROM stg_campaigns)),
          (SELECT greatest(max(x), DATE '2025-07-01') FROM (SELECT signup_date AS x FROM stg_customers UNION ALL SELECT sale_date FROM stg_orders
             UNION ALL SELECT sale_date FROM stg_order_lines UNION ALL SELECT start_date FROM stg_campaigns UNION ALL SELECT end_date FROM stg_campaigns)),
          INTERVAL 1 DAY)) AS d)),
dim_geography AS (
  SELECT row_number() OVER (ORDER BY country COLLATE "binary") AS geography_key, country, 'Europe' AS region
  FROM (SELECT DISTINCT country FROM (SELECT country FROM stg_customers UNION ALL SELECT country FROM stg_orders
        UNION ALL SELECT country FROM stg_stock) WHERE country IS NOT NULL)),
ch_all AS (
  SELECT channel AS channel_name, true AS is_sales FROM stg_channels
  UNION ALL SELECT channel, true FROM stg_orders UNION ALL SELECT channel, true FROM stg_order_lines
  UNION ALL SELECT channel, false FROM stg_campaigns),
dim_channel AS (
  SELECT row_number() OVER (ORDER BY a.channel_name COLLATE "binary") AS channel_key, a.channel_name,
         (SELECT description FROM stg_channels s WHERE s.channel = a.channel_name AND s.description IS NOT NULL ORDER BY s.pos LIMIT 1) AS channel_description,
         CASE WHEN a.is_sales THEN 'Sales' ELSE 'Marketing' END AS channel_type
  FROM (SELECT channel_name, bool_or(is_sales) AS is_sales FROM ch_all WHERE channel_name IS NOT NULL GROUP BY channel_name) a),
dim_customer AS (
  SELECT row_number() OVER (ORDER BY f.customer_id) AS customer_key, f.customer_id, g.geography_key, f.age_range, f.signup_date,
         CAST(strftime(f.signup_date, '%Y%m%d') AS INTEGER) AS signup_date_key, DATE '1900-01-01' AS effective_from,
         DATE '9999-12-31' AS effective_to, true AS is_current
  FROM (SELECT * FROM v_customers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY pos) = 1) f
  LEFT JOIN dim_geography g ON g.country = f.country),
dim_product AS (
  SELECT row_number() OVER (ORDER BY product_id) AS product_key, product_id, product_name, category, brand, color, size, gender,
         catalog_price, cost_price, DATE '1900-01-01' AS effective_from, DATE '9999-12-31' AS effective_to, true AS is_current
  FROM (SELECT * FROM v_products QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY pos) = 1)),
dim_campaign AS (
  SELECT row_number() OVER (ORDER BY f.pos) AS campaign_key, f.campaign_id, f.campaign_name, c.channel_key, f.start_date, f.end_date,
         CAST(strftime(f.start_date, '%Y%m%d') AS INTEGER) AS start_date_key, CAST(strftime(f.end_date, '%Y%m%d') AS INTEGER) AS end_date_key,
         f.discount_type, f.discount_value_raw, f.discount_percent_value, f.discount_amount_value
  FROM (SELECT * FROM v_campaigns QUALIFY row_number() OVER (PARTITION BY campaign_id ORDER BY pos) = 1) f
  LEFT JOIN dim_channel c ON c.channel_name = f.channel),
line_counts AS (SELECT sale_id, count(*) AS n FROM v_lines GROUP BY sale_id),
fact_order AS (
  SELECT o.sale_id, CAST(strftime(o.sale_date, '%Y%m%d') AS INTEGER) AS sale_date_key, c.customer_key, ch.channel_key,
         CAST(1 AS BIGINT) AS order_count, coalesce(lc.n, 0) AS line_item_count, o.total_amount, o.is_discounted
  FROM v_orders o JOIN dim_customer c ON c.customer_id = o.customer_id JOIN dim_channel ch ON ch.channel_name = o.channel
  LEFT JOIN line_counts lc ON lc.sale_id = o.sale_id),
camp_match AS (
  SELECT d.campaign_key, d.start_date, d.end_date, lower(d.campaign_name) AS n, lower(c.channel_name) AS cn
  FROM dim_campaign d LEFT JOIN dim_channel c ON c.channel_key = d.channel_key),
attribution AS (
  SELECT l.item_id, l.sale_id, l.sale_date, l.channel_campaigns,
         (SELECT min(m.campaign_key) FROM camp_match m
           WHERE (lower(l.channel_campaigns) = m.n OR lower(l.channel_campaigns) = m.cn)
             AND l.sale_date BETWEEN m.start_date AND m.end_date) AS campaign_key,
         (SELECT count(DISTINCT m.campaign_key) FROM camp_match m
           WHERE (lower(l.channel_campaigns) = m.n OR lower(l.channel_campaigns) = m.cn)
             AND l.sale_date BETWEEN m.start_date AND m.end_date) AS match_count
  FROM v_lines l),
fact_sales AS (
  SELECT l.item_id, l.sale_id, CAST(strftime(l.sale_date, '%Y%m%d') AS INTEGER) AS sale_date_key, c.customer_key, p.product_key,
         ch.channel_key,
         (SELECT min(m.campaign_key) FROM camp_match m
           WHERE (lower(l.channel_campaigns) = m.n OR lower(l.channel_campaigns) = m.cn)
             AND l.sale_date BETWEEN m.start_date AND m.end_date) AS campaign_key,
         l.quantity, l.original_price, l.unit_price,
         CAST(l.quantity * l.original_price AS DECIMAL(14,2)) AS gross_amount, CAST(l.item_total AS DECIMAL(14,2)) AS net_amount,
         CAST(CAST(l.quantity * l.original_price AS DECIMAL(14,2)) - l.item_total AS DECIMAL(14,2)) AS discount_amount,
         l.discount_percent, CAST(l.quantity * p.cost_price AS DECIMAL(14,2)) AS cost_amount,
         CAST(l.item_total - CAST(l.quantity * p.cost_price AS DECIMAL(14,2)) AS DECIMAL(14,2)) AS gross_profit, l.is_discounted
  FROM v_lines l
  JOIN v_orders o ON o.sale_id = l.sale_id
  JOIN dim_customer c ON c.customer_id = o.customer_id
  JOIN dim_product p ON p.product_id = l.product_id
  JOIN dim_channel ch ON ch.channel_name = l.channel),
fact_inventory AS (
  SELECT 20250701 AS snapshot_date_key, p.product_key, g.geography_key, s.stock_quantity,
         CAST(s.stock_quantity * p.cost_price AS DECIMAL(14,2)) AS stock_value_at_cost,
         CAST(s.stock_quantity * p.catalog_price AS DECIMAL(14,2)) AS stock_value_at_catalog
  FROM v_stock s JOIN dim_product p ON p.product_id = s.product_id JOIN dim_geography g ON g.country = s.country),
sales_wide AS (
  SELECT f.*, p.product_name, p.category, p.brand, p.color, p.size, c.customer_id, c.age_range, ch.channel_name,
         d.full_date, d.day_of_week, d.day_name, d.day_of_month, d.week_of_year, d.month_number, d.month_name,
         d.quarter_number, d.year_number, d.is_weekend, g.country,
         coalesce(m.campaign_name, 'No Campaign') AS campaign_name,
         CAST(f.gross_profit AS DOUBLE) / nullif(CAST(f.net_amount AS DOUBLE), 0) AS line_margin
  FROM fact_sales f
  LEFT JOIN dim_product p ON p.product_key = f.product_key
  LEFT JOIN dim_customer c ON c.customer_key = f.customer_key
  LEFT JOIN dim_channel ch ON ch.channel_key = f.channel_key
  LEFT JOIN dim_date d ON d.date_key = f.sale_date_key
  LEFT JOIN dim_geography g ON g.geography_key = c.geography_key
  LEFT JOIN dim_campaign m ON m.campaign_key = f.campaign_key),
inventory_wide AS (
  SELECT p.product_id, p.product_name, p.category, p.brand, p.color, p.size, g.country, i.stock_quantity,
         i.stock_value_at_cost, i.stock_value_at_catalog
  FROM fact_inventory i LEFT JOIN dim_product p ON p.product_key = i.product_key
  LEFT JOIN dim_geography g ON g.geography_key = i.geography_key),
orders_dated AS (
  SELECT f.*, d.full_date AS sale_date FROM fact_order f JOIN dim_date d ON d.date_key = f.sale_date_key),
date_range AS (
  SELECT min(sale_date) AS min_sale_date, max(sale_date) AS max_sale_date,
         CAST(max(sale_date) - min(sale_date) AS INTEGER) AS date_span_days, CAST(max(sale_date) + INTERVAL 1 DAY AS DATE) AS snapshot_date
  FROM orders_dated),
pref AS (
  SELECT customer_key, arg_min(channel_name, (-n, channel_name)) AS preferred_channel
  FROM (SELECT o.customer_key, ch.channel_name, count(*) AS n FROM orders_dated o JOIN dim_channel ch ON ch.channel_key = o.channel_key
        GROUP BY 1, 2) GROUP BY 1),
customer_features AS (
  SELECT c.customer_key, c.customer_id, c.age_range, g.country, c.signup_date, a.last_purchase_date,
         CAST(greatest(r.snapshot_date - a.last_purchase_date, 1) AS INTEGER) AS recency_days,
         a.frequency, CAST(a.monetary AS DECIMAL(24,2)) AS monetary,
         CAST(a.monetary AS DOUBLE) / a.frequency AS avg_order_value,
         CAST(greatest(a.last_purchase_date - c.signup_date, 0) AS INTEGER) AS tenure_days,
         p.preferred_channel,
         CAST(round(CAST(a.disc AS DECIMAL(20,0)) * 100 / CAST(a.frequency AS DECIMAL(20,0)), 2) AS DOUBLE) AS discount_usage_pct
  FROM (SELECT customer_key, max(sale_date) AS last_purchase_date, count(*) AS frequency, sum(total_amount) AS monetary,
               count(*) FILTER (WHERE is_discounted) AS disc FROM orders_dated GROUP BY 1) a
  JOIN dim_customer c ON c.customer_key = a.customer_key
  LEFT JOIN dim_geography g ON g.geography_key = c.geography_key
  LEFT JOIN pref p ON p.customer_key = a.customer_key
  CROSS JOIN date_range r
  WHERE c.is_current)
