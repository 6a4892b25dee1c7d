SELECT * EXCLUDE (grouping_level)
FROM sales_cube
WHERE title IN ('Ms.', 'Dr.') AND gender IN ('F', 'Unknown')
  AND product_category IN ('Tents', 'Lanterns', 'Kayaks')
