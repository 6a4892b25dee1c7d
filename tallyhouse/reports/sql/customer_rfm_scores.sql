SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::int
           AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY total_orders) - 1) // count(*) OVER ())::int
           AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY total_sales) - 1) // count(*) OVER ())::int
           AS monetary_score
FROM (
    SELECT customer_id,
           (max(last_order_date::date) OVER () - last_order_date::date)::int AS recency_days,
           total_orders, total_sales
    FROM customer_sales_summary
    WHERE customer_id IS NOT NULL)
