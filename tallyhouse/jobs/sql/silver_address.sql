SELECT *, 'SalesLT' AS _source_schema, 'Address' AS _source_table, 'bronze' AS _source_layer
FROM (
    SELECT AddressID, trim(AddressLine1, ' ') AS AddressLine1,
           trim(AddressLine2, ' ') AS AddressLine2, trim(City, ' ') AS City,
           trim(StateProvince, ' ') AS StateProvince, trim(CountryRegion, ' ') AS CountryRegion,
           trim(PostalCode, ' ') AS PostalCode, ModifiedDate
    FROM raw_address
    WHERE AddressID IS NOT NULL AND City IS NOT NULL)
QUALIFY row_number() OVER (
    PARTITION BY AddressID
    ORDER BY ModifiedDate DESC NULLS LAST, AddressLine1, AddressLine2, City, StateProvince,
             CountryRegion, PostalCode) = 1
