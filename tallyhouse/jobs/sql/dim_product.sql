SELECT ProductID AS product_id, p.Name AS product_name, ProductNumber AS product_number,
       Color AS color, StandardCost AS standard_cost, ListPrice AS list_price, Size AS size,
       Weight AS weight, c.ProductCategoryID AS product_category_id, c.Name AS product_category,
       m.ProductModelID AS product_model_id, m.Name AS product_model
FROM silver_product AS p
LEFT JOIN silver_product_category AS c ON c.ProductCategoryID = p.ProductCategoryID
LEFT JOIN silver_product_model AS m ON m.ProductModelID = p.ProductModelID
