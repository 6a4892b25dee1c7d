WITH lines AS (
    SELECT *, date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::date
                  AS cohort_month
    FROM fact_sales
    WHERE customer_id IS NOT NULL
)
SELECT cohort_month, date_diff('month', cohort_month, order_date::date)::int AS months_since,
       count(DISTINCT customer_id) AS active_customers, cohort_size,
       active_customers / cohort_size AS retention, round(sum(net_sales_amount), 2) AS net_sales
FROM lines
JOIN (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM lines GROUP BY ALL)
    USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
