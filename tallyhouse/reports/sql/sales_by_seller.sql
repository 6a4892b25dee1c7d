SELECT seller_id, year(order_date)::int AS order_year, seller_name, country_region,
       count(*) AS order_count, count(DISTINCT customer_id) AS customer_count,
       round(coalesce(sum(net), 0), 2) AS net_sales, round(sum(freight), 2) AS freight,
       round(sum(total_due), 2) AS total_due
FROM fact_orders
LEFT JOIN (SELECT sales_order_id, sum(net_sales_amount) AS net FROM fact_sales GROUP BY ALL)
    USING (sales_order_id)
LEFT JOIN dim_seller USING (seller_id)
GROUP BY ALL
