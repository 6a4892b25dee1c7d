SELECT * REPLACE (
    trim(Name, ' ') AS Name, trim(ProductNumber, ' ') AS ProductNumber, trim(Color, ' ') AS Color,
    trim(Size, ' ') AS Size, trim(ThumbnailPhotoFileName, ' ') AS ThumbnailPhotoFileName,
    trim(rowguid, ' ') AS rowguid)
FROM raw_product
WHERE ProductID IS NOT NULL AND Name IS NOT NULL
  AND coalesce(ListPrice, 0) >= 0 AND coalesce(StandardCost, 0) >= 0
