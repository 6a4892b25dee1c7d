SELECT 'customer' AS dimension, customer_id AS member_id,
       if(customer_id IN (SELECT CustomerID FROM raw_customer), 'rejected', 'missing') AS cause,
       count(*) AS line_count, min(order_date) AS first_order_date,
       round(sum(net_sales_amount), 2) AS net_sales
FROM fact_sales ANTI JOIN silver_customer ON CustomerID = customer_id
WHERE customer_id IS NOT NULL
GROUP BY customer_id
UNION ALL
SELECT 'product', product_id,
       if(product_id IN (SELECT ProductID FROM raw_product), 'rejected', 'missing'),
       count(*), min(order_date), round(sum(net_sales_amount), 2)
FROM fact_sales ANTI JOIN silver_product ON ProductID = product_id
GROUP BY product_id
