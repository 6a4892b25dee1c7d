SELECT SellerID AS seller_id, trim(Name, ' ') AS seller_name, City AS city,
       StateProvince AS state_province, CountryRegion AS country_region
FROM raw_seller AS s
LEFT JOIN silver_address AS a ON a.AddressID = s.AddressID
WHERE SellerID IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY SellerID ORDER BY s.ModifiedDate DESC NULLS LAST, seller_name, s.AddressID) = 1
