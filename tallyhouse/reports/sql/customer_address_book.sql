SELECT c.CustomerID AS customer_id, FirstName AS first_name, LastName AS last_name,
       l.AddressID AS address_id, AddressType AS address_type, AddressLine1 AS address_line_1,
       City AS city, StateProvince AS state_province, CountryRegion AS country_region,
       PostalCode AS postal_code,
       coalesce(a.AddressID = min(a.AddressID) OVER (PARTITION BY c.CustomerID), false)
           AS in_dimension
FROM silver_customer AS c
LEFT JOIN silver_customer_address AS l ON l.CustomerID = c.CustomerID
LEFT JOIN silver_address AS a ON a.AddressID = l.AddressID
