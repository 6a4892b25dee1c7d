SELECT ancestor AS product_category_id, c.Name AS product_category,
       count(DISTINCT category) AS subtree_categories,
       round(coalesce(sum(net_sales_amount) FILTER (category = ancestor), 0), 2) AS own_net_sales,
       round(coalesce(sum(net_sales_amount), 0), 2) AS subtree_net_sales,
       count(DISTINCT sales_order_id) AS subtree_orders
FROM category_climbs
JOIN silver_product_category AS c ON ProductCategoryID = ancestor
LEFT JOIN dim_product AS p ON p.product_category_id = category
LEFT JOIN fact_sales USING (product_id)
GROUP BY ancestor, c.Name
