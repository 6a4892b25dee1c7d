SELECT product_category_id, product_category, count(*) AS product_count,
       count(DISTINCT product_model_id) AS model_count,
       count(*) FILTER (product_id NOT IN (SELECT product_id FROM fact_sales)) AS unsold_products,
       count(*) - count(list_price) AS unpriced_products, min(list_price) AS min_list_price,
       list(list_price ORDER BY list_price)[(count(list_price) + 1) // 2] AS median_list_price,
       max(list_price) AS max_list_price
FROM dim_product
GROUP BY product_category_id, product_category
