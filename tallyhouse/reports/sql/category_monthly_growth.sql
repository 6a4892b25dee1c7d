WITH monthly AS (
    SELECT product_category, order_year, order_month, order_year * 12 + order_month AS number,
           round(sum(net_sales_amount), 2) AS net_sales
    FROM labelled_sales
    GROUP BY ALL
)
SELECT m.* EXCLUDE (number), p.net_sales AS prior_month_sales, y.net_sales AS prior_year_sales,
       if(p.net_sales > 0, (m.net_sales - p.net_sales)::double / p.net_sales, NULL) AS month_growth,
       if(y.net_sales > 0, (m.net_sales - y.net_sales)::double / y.net_sales, NULL) AS year_growth
FROM monthly AS m
LEFT JOIN monthly AS p ON p.product_category = m.product_category AND p.number = m.number - 1
LEFT JOIN monthly AS y ON y.product_category = m.product_category AND y.number = m.number - 12
