SELECT SalesOrderDetailID AS sales_order_detail_id, SalesOrderID AS sales_order_id,
       CustomerID AS customer_id, ProductID AS product_id, OrderDate AS order_date,
       DueDate AS due_date, ShipDate AS ship_date, Status AS status, OrderQty AS order_qty,
       UnitPrice AS unit_price, UnitPriceDiscount AS unit_price_discount, SubTotal AS sub_total,
       TaxAmt AS tax_amt, Freight AS freight, TotalDue AS total_due,
       (OrderQty * UnitPrice)::decimal(30, 4) AS gross_sales_amount,
       (gross_sales_amount * UnitPriceDiscount)::decimal(36, 8) AS discount_amount,
       (gross_sales_amount - discount_amount)::decimal(37, 8) AS net_sales_amount,
       year(OrderDate)::int AS order_year, month(OrderDate)::int AS order_month,
       quarter(OrderDate)::int AS order_quarter,
       strftime(OrderDate, '%Y%m%d')::int AS order_date_key
FROM silver_order_detail JOIN silver_order_header USING (SalesOrderID)
