WITH counts (table_name, checked_rows, failures) AS (
    SELECT 'Customer', count(*), MAP {
        'CustomerID not_null': count(*) - count(CustomerID),
        'FirstName not_null': count(*) - count(FirstName),
        'LastName not_null': count(*) - count(LastName)}
    FROM raw_customer
    UNION ALL
    SELECT 'Address', count(*), MAP {
        'AddressID not_null': count(*) - count(AddressID),
        'City not_null': count(*) - count(City)}
    FROM raw_address
    UNION ALL
    SELECT 'Product', count(*), MAP {
        'ProductID not_null': count(*) - count(ProductID),
        'Name not_null': count(*) - count(Name),
        'ListPrice null_or_non_negative': count(*) FILTER (ListPrice < 0),
        'StandardCost null_or_non_negative': count(*) FILTER (StandardCost < 0)}
    FROM raw_product
    UNION ALL
    SELECT 'ProductCategory', count(*), MAP {
        'ProductCategoryID not_null': count(*) - count(ProductCategoryID),
        'Name not_null': count(*) - count(Name)}
    FROM raw_product_category
    UNION ALL
    SELECT 'ProductModel', count(*), MAP {
        'ProductModelID not_null': count(*) - count(ProductModelID),
        'Name not_null': count(*) - count(Name)}
    FROM raw_product_model
    UNION ALL
    SELECT 'SalesOrderHeader', count(*), MAP {
        'SalesOrderID not_null': count(*) - count(SalesOrderID),
        'OrderDate not_null': count(*) - count(OrderDate),
        'SubTotal non_negative': count(*) - count(*) FILTER (SubTotal >= 0),
        'TaxAmt non_negative': count(*) - count(*) FILTER (TaxAmt >= 0),
        'Freight non_negative': count(*) - count(*) FILTER (Freight >= 0),
        'TotalDue non_negative': count(*) - count(*) FILTER (TotalDue >= 0)}
    FROM standardized_order_header
    UNION ALL
    SELECT 'SalesOrderDetail', count(*), MAP {
        'SalesOrderID not_null': count(*) - count(SalesOrderID),
        'SalesOrderDetailID not_null': count(*) - count(SalesOrderDetailID),
        'ProductID not_null': count(*) - count(ProductID),
        'OrderQty positive': count(*) - count(*) FILTER (OrderQty > 0),
        'UnitPrice non_negative': count(*) - count(*) FILTER (UnitPrice >= 0),
        'UnitPriceDiscount non_negative': count(*) - count(*) FILTER (UnitPriceDiscount >= 0)}
    FROM raw_order_detail
)
SELECT table_name, split_part(entry.key, ' ', 1) AS column_name,
       split_part(entry.key, ' ', 2) AS rule, checked_rows, entry.value AS failed_rows
FROM (SELECT table_name, checked_rows, unnest(map_entries(failures)) AS entry FROM counts)
