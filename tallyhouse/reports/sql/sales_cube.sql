SELECT grouping(title, gender, product_category)::int AS grouping_level,
       title, gender, product_category, count(DISTINCT sales_order_id) AS order_count,
       count(DISTINCT customer_id) AS customer_count, sum(order_qty)::bigint AS units_sold,
       round(sum(net_sales_amount), 2) AS net_sales
FROM labelled_sales
GROUP BY CUBE (title, gender, product_category)
HAVING count(*) > 0
