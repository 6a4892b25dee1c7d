SELECT f.*,
       coalesce(nullif(Title, ''), 'Unknown') AS title,
       coalesce(nullif(Gender, ''), 'Unknown') AS gender,
       coalesce(nullif(p.product_category, ''), 'Unknown') AS product_category
FROM fact_sales AS f
LEFT JOIN silver_customer ON CustomerID = customer_id
LEFT JOIN dim_product AS p ON p.product_id = f.product_id
