SELECT c.CustomerID AS customer_id, Title AS title, FirstName AS first_name,
       MiddleName AS middle_name, LastName AS last_name, CompanyName AS company_name,
       EmailAddress AS email_address, Phone AS phone,
       AddressLine1 AS address_line_1, AddressLine2 AS address_line_2, City AS city,
       StateProvince AS state_province, CountryRegion AS country_region, PostalCode AS postal_code
FROM silver_customer AS c
LEFT JOIN (
    SELECT CustomerID, min(AddressID) AS AddressID
    FROM silver_customer_address JOIN silver_address USING (AddressID)
    GROUP BY CustomerID) AS lowest ON lowest.CustomerID = c.CustomerID
LEFT JOIN silver_address AS a ON a.AddressID = lowest.AddressID
