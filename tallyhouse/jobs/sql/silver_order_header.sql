SELECT *, 'SalesLT' AS _source_schema, 'SalesOrderHeader' AS _source_table,
       'bronze' AS _source_layer
FROM valid_order_header
QUALIFY row_number() OVER (
    PARTITION BY SalesOrderID
    ORDER BY ModifiedDate DESC NULLS LAST, CustomerID, SellerID, OrderDate, DueDate, ShipDate,
             Status, OnlineOrderFlag, ShipMethod, SubTotal, TaxAmt, Freight, TotalDue,
             OrderNote) = 1
