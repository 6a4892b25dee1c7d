SELECT *, 'SalesLT' AS _source_schema, 'ProductCategory' AS _source_table, 'bronze' AS _source_layer
FROM (SELECT * REPLACE (trim(Name, ' ') AS Name) FROM raw_product_category)
WHERE ProductCategoryID IS NOT NULL AND Name IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY ProductCategoryID
    ORDER BY ModifiedDate DESC NULLS LAST, ParentProductCategoryID, Name) = 1
