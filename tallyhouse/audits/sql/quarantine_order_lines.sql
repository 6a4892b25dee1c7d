WITH checked AS (
    SELECT *,
           CASE WHEN SalesOrderID IS NULL THEN 'null_order_id'
                WHEN SalesOrderDetailID IS NULL THEN 'null_detail_id'
                WHEN ProductID IS NULL THEN 'null_product_id'
                WHEN OrderQty IS NULL OR OrderQty <= 0 THEN 'bad_quantity'
                WHEN UnitPrice IS NULL OR UnitPrice < 0 THEN 'bad_price'
                WHEN UnitPriceDiscount IS NULL OR UnitPriceDiscount < 0 THEN 'bad_discount'
           END AS fault
    FROM raw_order_detail
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY fault, SalesOrderID, SalesOrderDetailID
        ORDER BY ModifiedDate DESC NULLS LAST, ProductID, OrderQty, UnitPrice, UnitPriceDiscount
    ) AS place
    FROM checked
), explained AS (
    SELECT * EXCLUDE (fault, place),
           CASE WHEN fault IS NOT NULL THEN fault
                WHEN place > 1 THEN 'duplicate'
                WHEN SalesOrderID IN (SELECT SalesOrderID FROM silver_order_header) THEN NULL
                WHEN SalesOrderID IN (SELECT SalesOrderID FROM raw_order_header)
                    THEN 'rejected_order'
                ELSE 'missing_order'
           END AS reason
    FROM ranked
)
SELECT * FROM explained WHERE reason IS NOT NULL
