SELECT full_date, is_weekend, order_count, units_sold, round(net, 2) AS net_sales,
       round(sum(net) OVER (ORDER BY full_date ROWS 6 PRECEDING), 2) AS net_sales_7d,
       round(sum(net) OVER (PARTITION BY year(full_date) ORDER BY full_date), 2) AS net_sales_ytd
FROM (
    SELECT full_date, is_weekend, count(DISTINCT sales_order_id) AS order_count,
           coalesce(sum(order_qty), 0)::bigint AS units_sold,
           coalesce(sum(net_sales_amount), 0) AS net
    FROM dim_date LEFT JOIN fact_sales ON order_date_key = date_key
    GROUP BY ALL)
