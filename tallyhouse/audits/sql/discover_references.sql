WITH raw_ids AS (
    SELECT 'Customer' AS table_name, CustomerID FROM raw_customer
    UNION ALL BY NAME SELECT 'Address' AS table_name, AddressID FROM raw_address
    UNION ALL BY NAME SELECT 'CustomerAddress' AS table_name, COLUMNS('ID$')
                      FROM raw_customer_address
    UNION ALL BY NAME SELECT 'Product' AS table_name, COLUMNS('ID$') FROM raw_product
    UNION ALL BY NAME SELECT 'ProductCategory' AS table_name, COLUMNS('ID$')
                      FROM raw_product_category
    UNION ALL BY NAME SELECT 'ProductModel' AS table_name, COLUMNS('ID$') FROM raw_product_model
    UNION ALL BY NAME SELECT 'SalesOrderHeader' AS table_name, COLUMNS('ID$') FROM raw_order_header
    UNION ALL BY NAME SELECT 'SalesOrderDetail' AS table_name, COLUMNS('ID$') FROM raw_order_detail
    UNION ALL BY NAME SELECT 'EventLog' AS table_name, UserID FROM raw_event_log
    UNION ALL BY NAME SELECT 'Seller' AS table_name, COLUMNS('ID$') FROM raw_seller
), counted AS (
    SELECT table_name, column_name, id, count(*) AS uses,
           (sum(count(*)) OVER own)::bigint AS all_rows, count(*) OVER own AS all_values
    FROM (UNPIVOT raw_ids ON COLUMNS('ID$') INTO NAME column_name VALUE id)
    GROUP BY table_name, column_name, id
    WINDOW own AS (PARTITION BY table_name, column_name)
)
SELECT a.table_name, a.column_name, b.table_name AS target_table, b.column_name AS target_column,
       a.all_rows AS checked_rows, sum(a.uses)::bigint AS matched_rows, count(*) AS shared_values,
       b.all_values AS target_values, b.all_rows AS target_rows
FROM counted AS a JOIN counted AS b USING (id)
WHERE (a.table_name, a.column_name) <> (b.table_name, b.column_name)
GROUP BY ALL
HAVING 100 * matched_rows >= 95 * checked_rows
