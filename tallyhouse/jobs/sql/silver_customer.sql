SELECT *, 'SalesLT' AS _source_schema, 'Customer' AS _source_table, 'bronze' AS _source_layer
FROM valid_customer
QUALIFY row_number() OVER (
    PARTITION BY CustomerID
    ORDER BY ModifiedDate DESC NULLS LAST, Title, FirstName, MiddleName, LastName, CompanyName,
             EmailAddress, Phone, Gender) = 1
