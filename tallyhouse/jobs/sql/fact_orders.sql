SELECT SalesOrderID AS sales_order_id, CustomerID AS customer_id, SellerID AS seller_id,
       OrderDate AS order_date, DueDate AS due_date, ShipDate AS ship_date, h.Status AS status,
       SubTotal AS sub_total, TaxAmt AS tax_amt, h.Freight AS freight, TotalDue AS total_due,
       strftime(OrderDate, '%Y%m%d')::int AS order_date_key,
       count(order_qty) AS line_count, coalesce(sum(order_qty), 0)::bigint AS units,
       round(coalesce(sum(net_sales_amount), 0), 2) AS net_sales
FROM silver_order_header AS h
LEFT JOIN fact_sales AS f ON f.sales_order_id = h.SalesOrderID
GROUP BY ALL
