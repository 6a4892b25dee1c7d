SELECT full_date, count(SalesOrderID) AS open_orders,
       count(*) FILTER (DueDate::date < full_date) AS overdue_orders,
       round(coalesce(sum(TotalDue), 0), 2) AS open_value
FROM dim_date
LEFT JOIN (SELECT * FROM silver_order_header WHERE coalesce(Status, 0) NOT IN (4, 6))
    ON OrderDate::date <= full_date AND coalesce(ShipDate::date, 'infinity') > full_date
GROUP BY full_date
