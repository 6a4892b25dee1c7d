SELECT 'fact_sales' AS table_name, count(*) AS rows_written, 23 AS column_count,
       round(sum(net_sales_amount), 2) AS net_total
FROM fact_sales
UNION ALL SELECT 'dim_customer', count(*), 15, NULL FROM dim_customer
UNION ALL SELECT 'dim_product', count(*), 13, NULL FROM dim_product
UNION ALL SELECT 'dim_date', count(*), 10, NULL FROM dim_date
UNION ALL SELECT 'customer_sales_summary', count(*), 11, sum(total_sales)
          FROM customer_sales_summary
UNION ALL SELECT 'product_sales_summary', count(*), 8, sum(net_sales) FROM product_sales_summary
UNION ALL SELECT 'monthly_sales_summary', count(*), 6, sum(net_sales) FROM monthly_sales_summary
