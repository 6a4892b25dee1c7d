SELECT *, 'SalesLT' AS _source_schema, 'CustomerAddress' AS _source_table, 'bronze' AS _source_layer
FROM (SELECT * REPLACE (trim(AddressType, ' ') AS AddressType) FROM raw_customer_address)
QUALIFY row_number() OVER (
    PARTITION BY CustomerID, AddressID ORDER BY ModifiedDate DESC NULLS LAST, AddressType) = 1
