SELECT category AS product_category,
       (row_number() OVER (PARTITION BY category ORDER BY net_sales DESC, product_id))::int
           AS sales_rank,
       product_id, product_name, units_sold, net_sales
FROM (
    SELECT *, coalesce(nullif(product_category, ''), 'Unknown') AS category
    FROM product_sales_summary)
QUALIFY sales_rank <= 10
