SELECT category AS product_category_id, Name AS product_category,
       CASE WHEN next_up IS NULL THEN 'rooted'
            WHEN list_contains(visited, next_up) THEN 'cycle'
            ELSE 'orphan' END AS tree_status,
       if(next_up IS NULL, ancestor, NULL) AS root_category_id,
       if(next_up IS NULL, len(visited) - 1, NULL)::int AS depth,
       if(next_up IS NULL, path, NULL) AS path
FROM category_climbs JOIN silver_product_category ON ProductCategoryID = category
QUALIFY row_number() OVER (PARTITION BY category ORDER BY len(visited) DESC) = 1
