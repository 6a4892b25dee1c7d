WITH keys (table_name, complete_keys, distinct_keys, row_count) AS (
    SELECT 'Customer', count(CustomerID), count(DISTINCT CustomerID), count(*) FROM raw_customer
    UNION ALL
    SELECT 'Address', count(AddressID), count(DISTINCT AddressID), count(*) FROM raw_address
    UNION ALL
    SELECT 'Product', count(ProductID), count(DISTINCT ProductID), count(*) FROM raw_product
    UNION ALL
    SELECT 'ProductCategory', count(ProductCategoryID), count(DISTINCT ProductCategoryID), count(*)
    FROM raw_product_category
    UNION ALL
    SELECT 'ProductModel', count(ProductModelID), count(DISTINCT ProductModelID), count(*)
    FROM raw_product_model
    UNION ALL
    SELECT 'SalesOrderHeader', count(SalesOrderID), count(DISTINCT SalesOrderID), count(*)
    FROM raw_order_header
    UNION ALL
    SELECT 'CustomerAddress', count(pair), count(DISTINCT pair), count(*)
    FROM (SELECT CustomerID || '/' || AddressID AS pair FROM raw_customer_address)
    UNION ALL
    SELECT 'SalesOrderDetail', count(pair), count(DISTINCT pair), count(*)
    FROM (SELECT SalesOrderID || '/' || SalesOrderDetailID AS pair FROM raw_order_detail)
)
SELECT table_name, 'null_key' AS check_name, row_count - complete_keys AS violations FROM keys
UNION ALL SELECT table_name, 'duplicate_key', complete_keys - distinct_keys FROM keys
UNION ALL SELECT 'CustomerAddress', 'orphan_CustomerID', count(CustomerID)
          FROM raw_customer_address ANTI JOIN raw_customer USING (CustomerID)
UNION ALL SELECT 'CustomerAddress', 'orphan_AddressID', count(AddressID)
          FROM raw_customer_address ANTI JOIN raw_address USING (AddressID)
UNION ALL SELECT 'Product', 'orphan_ProductCategoryID', count(ProductCategoryID)
          FROM raw_product ANTI JOIN raw_product_category USING (ProductCategoryID)
UNION ALL SELECT 'Product', 'orphan_ProductModelID', count(ProductModelID)
          FROM raw_product ANTI JOIN raw_product_model USING (ProductModelID)
UNION ALL SELECT 'SalesOrderHeader', 'orphan_CustomerID', count(CustomerID)
          FROM raw_order_header ANTI JOIN raw_customer USING (CustomerID)
UNION ALL SELECT 'SalesOrderDetail', 'orphan_SalesOrderID', count(SalesOrderID)
          FROM raw_order_detail ANTI JOIN raw_order_header USING (SalesOrderID)
UNION ALL SELECT 'SalesOrderDetail', 'orphan_ProductID', count(ProductID)
          FROM raw_order_detail ANTI JOIN raw_product USING (ProductID)
