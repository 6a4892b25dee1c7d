WITH yearly AS (
    SELECT product_category, product_id, order_year, sum(order_qty) AS units,
           (round(sum(net_sales_amount), 2) * 100)::hugeint AS cents
    FROM labelled_sales GROUP BY ALL
), compared AS (
    SELECT product_category, order_year, a.cents AS earlier, b.cents AS later,
           a.cents * (b.units - a.units) AS valued,
           sign(valued) * ((2 * abs(valued) + a.units) // (2 * a.units)) AS volume
    FROM (SELECT * REPLACE (order_year + 1 AS order_year) FROM yearly) AS a
    FULL JOIN yearly AS b USING (product_category, product_id, order_year)
)
SELECT product_category, order_year,
       (coalesce(COLUMNS('_(sales|effect)$'), 0)::decimal(36, 0) * 0.01)::decimal(38, 2)
FROM (
    SELECT product_category, order_year, sum(earlier) AS prior_sales,
           sum(later) FILTER (earlier IS NULL) AS gained_sales,
           sum(earlier) FILTER (later IS NULL) AS lost_sales, sum(volume) AS volume_effect,
           sum(later - earlier - volume) AS price_effect, sum(later) AS current_sales
    FROM compared
    WHERE order_year > (SELECT min(order_year) FROM yearly)
      AND order_year <= (SELECT max(order_year) FROM yearly)
    GROUP BY ALL)
