-- Totals of the order reconciliation.
WITH num AS (
  SELECT sale_id,
         CASE WHEN regexp_full_match(trim(total_amount), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(total_amount) AS DECIMAL(14,2)) END AS total_amount
  FROM store_orders),
lines AS (
  SELECT sale_id,
         sum(CASE WHEN regexp_full_match(trim(item_total), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(item_total) AS DECIMAL(14,2)) END) AS line_sum
  FROM store_order_lines WHERE sale_id IS NOT NULL GROUP BY sale_id),
rec AS (
  SELECT o.total_amount - coalesce(l.line_sum, 0) AS amount_diff,
         coalesce(abs(o.total_amount - coalesce(l.line_sum, 0)) <= 0.01, false) AS is_reconciled
  FROM num o LEFT JOIN lines l ON o.sale_id = l.sale_id)
SELECT count(*) FILTER (WHERE is_reconciled) AS reconciled, count(*) FILTER (WHERE NOT is_reconciled) AS unreconciled,
       CAST(count(*) FILTER (WHERE is_reconciled) AS DOUBLE) / count(*) AS reconciled_rate,
       CAST(coalesce(sum(abs(amount_diff)), 0) AS DECIMAL(24,2)) AS total_abs_diff
FROM rec
