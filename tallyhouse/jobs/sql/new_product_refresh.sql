SELECT *, false AS is_new FROM dim_product
UNION ALL
SELECT ProductID, trim(p.Name, ' '), trim(ProductNumber, ' '), trim(Color, ' '), StandardCost,
       ListPrice, trim(Size, ' '), Weight, c.ProductCategoryID, c.Name, m.ProductModelID, m.Name,
       true
FROM append_products AS p
LEFT JOIN silver_product_category AS c ON c.ProductCategoryID = p.ProductCategoryID
LEFT JOIN silver_product_model AS m ON m.ProductModelID = p.ProductModelID
WHERE p.Name IS NOT NULL AND coalesce(ListPrice, 0) >= 0 AND coalesce(StandardCost, 0) >= 0
