WITH RECURSIVE climbs AS (
    SELECT ProductCategoryID AS category, ProductCategoryID AS ancestor,
           ParentProductCategoryID AS next_up, [ProductCategoryID] AS visited, Name AS path
    FROM silver_product_category
    UNION ALL
    SELECT category, ProductCategoryID, ParentProductCategoryID,
           list_append(visited, ProductCategoryID), Name || ' > ' || path
    FROM climbs JOIN silver_product_category ON ProductCategoryID = next_up
    WHERE NOT list_contains(visited, next_up)
)
SELECT * FROM climbs
