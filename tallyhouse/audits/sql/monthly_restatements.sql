WITH orders AS (
    SELECT date_trunc('month', f.OrderDate) AS first_month, f.TotalDue AS first_amount,
           date_trunc('month', c.OrderDate) AS current_month, c.TotalDue AS current_amount
    FROM valid_order_header AS f JOIN silver_order_header AS c USING (SalesOrderID)
    QUALIFY row_number() OVER (
        PARTITION BY SalesOrderID ORDER BY f.ModifiedDate NULLS FIRST, f.OrderDate, f.TotalDue) = 1
), as_entered AS (
    SELECT first_month AS month, count(*) AS orders, sum(first_amount) AS amount,
           count(*) FILTER (first_month <> current_month) AS moved
    FROM orders GROUP BY ALL
), as_corrected AS (
    SELECT current_month AS month, count(*) AS orders, sum(current_amount) AS amount,
           count(*) FILTER (first_month <> current_month) AS moved
    FROM orders GROUP BY ALL
)
SELECT year(month)::int AS order_year, month(month)::int AS order_month,
       coalesce(e.orders, 0) AS first_orders, coalesce(c.moved, 0) AS orders_moved_in,
       coalesce(e.moved, 0) AS orders_moved_out, coalesce(c.orders, 0) AS current_orders,
       round(coalesce(e.amount, 0), 2) AS first_total,
       round(coalesce(c.amount, 0), 2) AS current_total,
       round(coalesce(c.amount, 0) - coalesce(e.amount, 0), 2) AS restatement
FROM as_entered AS e FULL JOIN as_corrected AS c USING (month)
