-- over star_schema
, tagged AS (
    FROM v_orders SELECT 'fact_order' AS table_name, 1 AS staged, 0 AS built
    UNION ALL FROM v_lines SELECT 'fact_sales', 1, 0
    UNION ALL FROM v_stock SELECT 'fact_inventory', 1, 0
    UNION ALL FROM fact_order SELECT 'fact_order', 0, 1
    UNION ALL FROM fact_sales SELECT 'fact_sales', 0, 1
    UNION ALL FROM fact_inventory SELECT 'fact_inventory', 0, 1
)
SELECT table_name, sum(staged)::BIGINT AS expected_rows, sum(built)::BIGINT AS actual_rows,
       (sum(built) - sum(staged))::BIGINT AS diff, if(sum(built) = sum(staged), 'PASS', 'FAIL') AS status
FROM tagged GROUP BY table_name
