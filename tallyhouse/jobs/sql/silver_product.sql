SELECT *, 'SalesLT' AS _source_schema, 'Product' AS _source_table, 'bronze' AS _source_layer
FROM valid_product AS version
QUALIFY row_number() OVER (
    PARTITION BY ProductID ORDER BY ModifiedDate DESC NULLS LAST, version) = 1
