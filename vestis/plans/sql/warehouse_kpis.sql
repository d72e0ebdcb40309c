-- over star_schema
, lines AS (
    SELECT sum(net_amount) AS revenue, sum(quantity) AS pieces, sum(gross_profit) AS profit FROM fact_sales
), headers AS (
    SELECT sum(total_amount) AS revenue, sum(order_count) AS orders FROM fact_order
), sizes AS (
    SELECT (SELECT count(*) FROM dim_customer) AS customers, (SELECT count(*) FROM dim_product) AS products,
           (SELECT sum(stock_quantity) FROM fact_inventory) AS stock
), listed AS (
    SELECT unnest([
        {'kpi': 'Revenue from fact_order', 'value': headers.revenue::DECIMAL(38, 2)},
        {'kpi': 'Revenue from fact_sales', 'value': lines.revenue::DECIMAL(38, 2)},
        {'kpi': 'Orders', 'value': orders::DECIMAL(38, 2)}, {'kpi': 'Customers', 'value': customers::DECIMAL(38, 2)},
        {'kpi': 'Products', 'value': products::DECIMAL(38, 2)}, {'kpi': 'Quantity Sold', 'value': pieces::DECIMAL(38, 2)},
        {'kpi': 'Gross Profit', 'value': profit::DECIMAL(38, 2)}, {'kpi': 'Inventory Quantity', 'value': stock::DECIMAL(38, 2)}
    ], recursive := true)
    FROM lines, headers, sizes
)
FROM listed
