SELECT product_category, order_year, order_month, count(*) AS line_count,
       sum(order_qty)::bigint AS units_sold, round(sum(net_sales_amount), 2) AS net_sales
FROM labelled_sales
GROUP BY ALL
