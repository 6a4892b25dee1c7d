SELECT *, 'SalesLT' AS _source_schema, 'SalesOrderDetail' AS _source_table,
       'bronze' AS _source_layer
FROM raw_order_detail
WHERE SalesOrderID IS NOT NULL AND SalesOrderDetailID IS NOT NULL AND ProductID IS NOT NULL
  AND OrderQty > 0 AND UnitPrice >= 0 AND UnitPriceDiscount >= 0
QUALIFY row_number() OVER (
    PARTITION BY SalesOrderID, SalesOrderDetailID
    ORDER BY ModifiedDate DESC NULLS LAST, ProductID, OrderQty, UnitPrice, UnitPriceDiscount) = 1
