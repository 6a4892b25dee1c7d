SELECT sales_order_id, sales_order_detail_id, full_date, year, month_name, is_weekend,
       customer_id, c.title, Gender AS gender, city, country_region,
       product_id, product_name, product_category, product_model, order_qty, net_sales_amount
FROM fact_sales
JOIN dim_date ON date_key = order_date_key
LEFT JOIN dim_customer AS c USING (customer_id)
LEFT JOIN silver_customer ON CustomerID = customer_id
LEFT JOIN dim_product USING (product_id)
