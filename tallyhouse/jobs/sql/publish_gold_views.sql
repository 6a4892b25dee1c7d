SELECT table_name AS view_name, rows_written AS row_count,
       CASE table_name
           WHEN 'dim_customer' THEN
               'customer_id,title,first_name,middle_name,last_name,company_name,email_address,'
               || 'phone,address_line_1,address_line_2,city,state_province,country_region,'
               || 'postal_code,gold_processed_at'
           WHEN 'dim_product' THEN
               'product_id,product_name,product_number,color,standard_cost,list_price,size,weight,'
               || 'product_category_id,product_category,product_model_id,product_model,'
               || 'gold_processed_at'
           WHEN 'dim_date' THEN
               'full_date,date_key,year,quarter,month,month_name,week_of_year,day_of_month,'
               || 'day_name,is_weekend'
           WHEN 'fact_sales' THEN
               'sales_order_detail_id,sales_order_id,customer_id,product_id,order_date,due_date,'
               || 'ship_date,status,order_qty,unit_price,unit_price_discount,sub_total,tax_amt,'
               || 'freight,total_due,gross_sales_amount,discount_amount,net_sales_amount,'
               || 'order_year,order_month,order_quarter,order_date_key,gold_processed_at'
           WHEN 'customer_sales_summary' THEN
               'customer_id,first_name,last_name,company_name,city,country_region,total_orders,'
               || 'total_units_purchased,total_sales,average_line_value,last_order_date'
           WHEN 'product_sales_summary' THEN
               'product_id,product_name,product_category,units_sold,order_count,gross_sales,'
               || 'discount_amount,net_sales'
           WHEN 'monthly_sales_summary' THEN
               'order_year,order_month,total_orders,unique_customers,units_sold,net_sales'
       END AS column_names
FROM silver_to_gold
