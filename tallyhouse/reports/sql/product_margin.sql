SELECT product_id, order_year, round(sum(net_sales_amount), 2) AS net_sales,
       round(sum(order_qty * StandardCost), 2) AS total_cost,
       round(sum(net_sales_amount - order_qty * StandardCost), 2) AS margin,
       if(net_sales > 0, margin::double / net_sales, NULL) AS margin_rate,
       sum((net_sales_amount < order_qty * StandardCost)::int)::bigint AS lines_below_cost
FROM fact_sales LEFT JOIN silver_product ON ProductID = product_id
GROUP BY product_id, order_year
