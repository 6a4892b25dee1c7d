SELECT ModifiedDate::date AS modified_day, count(*) AS row_count,
       count(*) FILTER (no_id) AS null_id_rows, count(*) FILTER (quantity) AS bad_quantity_rows,
       count(*) FILTER (price) AS bad_price_rows, count(*) FILTER (discount) AS bad_discount_rows,
       count(*) FILTER (no_id OR quantity OR price OR discount) AS failed_rows,
       failed_rows / row_count AS failure_rate
FROM (
    SELECT ModifiedDate,
           SalesOrderID IS NULL OR SalesOrderDetailID IS NULL OR ProductID IS NULL AS no_id,
           coalesce(OrderQty <= 0, true) AS quantity, coalesce(UnitPrice < 0, true) AS price,
           coalesce(UnitPriceDiscount < 0, true) AS discount
    FROM raw_order_detail)
GROUP BY modified_day
