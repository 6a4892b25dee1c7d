SELECT schema_name, table_name, row_count, len(filled)::int AS column_count,
       (row_count * len(filled) - list_sum(filled))::bigint AS null_cells
FROM (
    SELECT 'SalesLT', 'Customer', (SELECT count(*) FROM raw_customer), [*COLUMNS(*)]
    FROM (SELECT count(COLUMNS(*)) FROM raw_customer)
    UNION ALL
    SELECT 'SalesLT', 'Address', (SELECT count(*) FROM raw_address), [*COLUMNS(*)]
    FROM (SELECT count(COLUMNS(*)) FROM raw_address)
    UNION ALL
    SELECT 'SalesLT', 'CustomerAddress', (SELECT count(*) FROM raw_customer_address), [*COLUMNS(*)]
    FROM (SELECT count(COLUMNS(*)) FROM raw_customer_address)
    UNION ALL
    SELECT 'SalesLT', 'Product', (SELECT count(*) FROM raw_product), [*COLUMNS(*)]
    FROM (SELECT count(COLUMNS(*)) FROM raw_product)
    UNION ALL
    SELECT 'SalesLT', 'ProductCategory', (SELECT count(*) FROM raw_product_category), [*COLUMNS(*)]
    FROM (SELECT count(COLUMNS(*)) FROM raw_product_category)
    UNION ALL
    SELECT 'SalesLT', 'ProductModel', (SELECT count(*) FROM raw_product_model), [*COLUMNS(*)]
    FROM (SELECT count(COLUMNS(*)) FROM raw_product_model)
    UNION ALL
    SELECT 'SalesLT', 'SalesOrderHeader', (SELECT count(*) FROM raw_order_header), [*COLUMNS(*)]
    FROM (SELECT count(COLUMNS(*)) FROM raw_order_header)
    UNION ALL
    SELECT 'SalesLT', 'SalesOrderDetail', (SELECT count(*) FROM raw_order_detail), [*COLUMNS(*)]
    FROM (SELECT count(COLUMNS(*)) FROM raw_order_detail)
    UNION ALL
    SELECT 'dbo', 'EventLog', (SELECT count(*) FROM raw_event_log), [*COLUMNS(*)]
    FROM (SELECT count(COLUMNS(*)) FROM raw_event_log)
    UNION ALL
    SELECT 'Staff', 'Seller', (SELECT count(*) FROM raw_seller), [*COLUMNS(*)]
    FROM (SELECT count(COLUMNS(*)) FROM raw_seller)
) AS tables (schema_name, table_name, row_count, filled)
