SELECT CASE grouping(country_region, state_province, city)
           WHEN 0 THEN 'city' WHEN 1 THEN 'state' WHEN 3 THEN 'country' ELSE 'total'
       END AS geo_level,
       country_region, state_province, city, count(DISTINCT customer_id) AS customer_count,
       count(DISTINCT sales_order_id) AS order_count, round(sum(net_sales_amount), 2) AS net_sales
FROM (
    SELECT customer_id, sales_order_id, net_sales_amount,
           coalesce(nullif(country_region, ''), 'Unknown') AS country_region,
           coalesce(nullif(state_province, ''), 'Unknown') AS state_province,
           coalesce(nullif(city, ''), 'Unknown') AS city
    FROM fact_sales LEFT JOIN dim_customer USING (customer_id))
GROUP BY ROLLUP (country_region, state_province, city)
HAVING count(*) > 0
