SELECT ShipMethod AS ship_method, year(OrderDate)::int AS order_year,
       month(OrderDate)::int AS order_month, count(*) AS shipped_orders,
       count(*) FILTER (ShipDate::date > DueDate::date) AS late_orders,
       sum(wait) / count(*) AS mean_days,
       list(wait ORDER BY wait)[(count(*) + 1) // 2] AS median_days,
       list(wait ORDER BY wait)[(9 * count(*) + 9) // 10] AS p90_days
FROM (SELECT *, (ShipDate::date - OrderDate::date)::int AS wait FROM silver_order_header)
WHERE wait >= 0
GROUP BY ship_method, order_year, order_month
