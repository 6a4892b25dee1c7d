SELECT SalesOrderID, Status::varchar AS Status, OnlineOrderFlag,
       round(SubTotal, 2)::decimal(18, 2) AS SubTotal,
       round(TotalDue, 2)::decimal(18, 2) AS TotalDue,
       substring(OrderNote, 1, 128) AS OrderNote, ModifiedDate::date AS ModifiedDate
FROM raw_order_header
