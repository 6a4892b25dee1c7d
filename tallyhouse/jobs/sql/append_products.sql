SELECT (SELECT coalesce(max(ProductID), 0) FROM raw_product)
           + row_number() OVER (ORDER BY RequestID) AS ProductID,
       * EXCLUDE (RequestID)
FROM new_product
