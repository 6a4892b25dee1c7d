SELECT sales_order_id, issue, billed, expected, (billed - expected)::decimal(38, 4) AS difference
FROM (
    SELECT sales_order_id, 'no_lines' AS issue, sub_total AS billed, 0::decimal(38, 4) AS expected
    FROM fact_orders WHERE line_count = 0
    UNION ALL
    SELECT sales_order_id, 'sub_total', sub_total, net_sales::decimal(38, 4)
    FROM fact_orders WHERE line_count > 0 AND abs(sub_total - net_sales::decimal(38, 4)) > 0.01
    UNION ALL
    SELECT sales_order_id, 'total_due', total_due, sub_total + tax_amt + freight
    FROM fact_orders WHERE abs(total_due - sub_total - tax_amt - freight) > 0.01)
