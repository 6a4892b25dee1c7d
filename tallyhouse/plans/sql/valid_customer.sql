SELECT CustomerID, trim(Title, ' ') AS Title, trim(FirstName, ' ') AS FirstName,
       trim(MiddleName, ' ') AS MiddleName, trim(LastName, ' ') AS LastName,
       trim(CompanyName, ' ') AS CompanyName, trim(EmailAddress, ' ') AS EmailAddress,
       trim(Phone, ' ') AS Phone, trim(Gender, ' ') AS Gender, ModifiedDate
FROM raw_customer
WHERE CustomerID IS NOT NULL AND FirstName IS NOT NULL AND LastName IS NOT NULL
