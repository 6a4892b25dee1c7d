SELECT product_id, net_sales, sales_rank, so_far::double / total AS cumulative_share,
       CASE WHEN (so_far - net_sales) * 100 < total * 80 THEN 'A'
            WHEN (so_far - net_sales) * 100 < total * 95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM (
    SELECT product_id, net_sales, row_number() OVER ranking AS sales_rank,
           sum(net_sales) OVER ranking AS so_far, sum(net_sales) OVER () AS total
    FROM product_sales_summary
    WHERE net_sales > 0
    WINDOW ranking AS (ORDER BY net_sales DESC, product_id))
