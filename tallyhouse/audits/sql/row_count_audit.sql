SELECT schema_name, table_name, source_rows, source_rows - valid_rows AS rejected_rows,
       valid_rows - silver_rows AS duplicate_rows, silver_rows
FROM bronze_to_silver
JOIN (
    SELECT 'Customer', count(*) FROM valid_customer
    UNION ALL SELECT 'Address', count(AddressID || City) FROM raw_address
    UNION ALL SELECT 'CustomerAddress', count(*) FROM raw_customer_address
    UNION ALL SELECT 'Product', count(*) FROM valid_product
    UNION ALL SELECT 'ProductCategory', count(ProductCategoryID || Name) FROM raw_product_category
    UNION ALL SELECT 'ProductModel', count(ProductModelID || Name) FROM raw_product_model
    UNION ALL SELECT 'SalesOrderHeader', count(*) FROM valid_order_header
    UNION ALL SELECT 'SalesOrderDetail', count(SalesOrderID || SalesOrderDetailID || ProductID)
              FROM raw_order_detail WHERE OrderQty > 0 AND UnitPrice >= 0 AND UnitPriceDiscount >= 0
    UNION ALL SELECT 'EventLog', count(*) FROM raw_event_log
) AS valid (table_name, valid_rows) USING (table_name)
