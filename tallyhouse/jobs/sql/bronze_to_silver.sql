SELECT schema_name, table_name, row_count AS source_rows, silver_rows,
       row_count - silver_rows AS removed_rows
FROM ingest_bronze
JOIN (
    SELECT 'Customer', count(*) FROM silver_customer
    UNION ALL SELECT 'Address', count(*) FROM silver_address
    UNION ALL SELECT 'CustomerAddress', count(*) FROM silver_customer_address
    UNION ALL SELECT 'Product', count(*) FROM silver_product
    UNION ALL SELECT 'ProductCategory', count(*) FROM silver_product_category
    UNION ALL SELECT 'ProductModel', count(*) FROM silver_product_model
    UNION ALL SELECT 'SalesOrderHeader', count(*) FROM silver_order_header
    UNION ALL SELECT 'SalesOrderDetail', count(*) FROM silver_order_detail
    UNION ALL SELECT 'EventLog', count(*) FROM silver_event_log
) AS kept (table_name, silver_rows) USING (table_name)
