SELECT sales_order_id, sales_order_detail_id, product_id, order_date, unit_price,
       ModifiedDate AS price_since, ListPrice AS list_price, StandardCost AS standard_cost,
       (ListPrice - unit_price)::decimal(20, 4) AS markdown
FROM fact_sales
LEFT JOIN (
    SELECT * FROM valid_product AS version
    QUALIFY row_number() OVER (PARTITION BY ProductID, ModifiedDate ORDER BY version) = 1
) ON ProductID = product_id AND ModifiedDate <= order_date
QUALIFY row_number() OVER (
    PARTITION BY sales_order_id, sales_order_detail_id ORDER BY ModifiedDate DESC) = 1
