WITH weighted AS (
    SELECT *, (10000 * if(sum(gross_sales_amount) OVER (PARTITION BY sales_order_id) > 0,
                          gross_sales_amount, order_qty))::hugeint AS weight
    FROM fact_sales
), cumulated AS (
    SELECT *, (tax_amt * 10000.0)::hugeint AS tax, (freight * 10000.0)::hugeint AS carriage,
           sum(weight) OVER (PARTITION BY sales_order_id ORDER BY sales_order_detail_id) AS so_far,
           sum(weight) OVER (PARTITION BY sales_order_id) AS total
    FROM weighted
)
SELECT sales_order_id, sales_order_detail_id, product_id, order_date_key, order_qty,
       gross_sales_amount,
       ((tax * so_far // total - tax * (so_far - weight) // total)::decimal(30, 0) * 0.0001)
           ::decimal(19, 4) AS line_tax,
       ((carriage * so_far // total - carriage * (so_far - weight) // total)::decimal(30, 0)
           * 0.0001)::decimal(19, 4) AS line_freight
FROM cumulated
