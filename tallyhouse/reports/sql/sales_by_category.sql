SELECT product_category, count(DISTINCT product_id) AS products_sold,
       count(DISTINCT sales_order_id) AS order_count, sum(order_qty)::bigint AS units_sold,
       round(sum(net_sales_amount), 2) AS net_sales
FROM labelled_sales
GROUP BY ALL
