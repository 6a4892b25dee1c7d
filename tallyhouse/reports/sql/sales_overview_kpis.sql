SELECT round(coalesce(sum(net_sales_amount), 0), 2) AS total_net_sales,
       count(DISTINCT sales_order_id) AS total_orders,
       (SELECT count(*) FROM dim_product) AS product_count,
       (SELECT count(DISTINCT product_category_id) FROM dim_product) AS category_count,
       (SELECT count(*) FROM dim_customer) AS customer_count
FROM fact_sales
