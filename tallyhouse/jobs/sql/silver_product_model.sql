SELECT *, 'SalesLT' AS _source_schema, 'ProductModel' AS _source_table, 'bronze' AS _source_layer
FROM (
    SELECT * REPLACE (trim(Name, ' ') AS Name, trim(CatalogDescription, ' ') AS CatalogDescription)
    FROM raw_product_model)
WHERE ProductModelID IS NOT NULL AND Name IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY ProductModelID ORDER BY ModifiedDate DESC NULLS LAST, Name, CatalogDescription) = 1
