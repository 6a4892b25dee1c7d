SELECT year(OrderDate)::int AS order_year, month(OrderDate)::int AS order_month, Status AS status,
       count(*) AS order_count, count(DISTINCT CustomerID) AS unique_customers,
       round(sum(TotalDue), 2) AS total_due
FROM silver_order_header
GROUP BY ALL
