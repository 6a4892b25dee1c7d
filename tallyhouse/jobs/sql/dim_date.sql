SELECT full_date, strftime(full_date, '%Y%m%d')::int AS date_key, year(full_date)::int AS year,
       quarter(full_date)::int AS quarter, month(full_date)::int AS month,
       monthname(full_date) AS month_name, weekofyear(full_date)::int AS week_of_year,
       day(full_date)::int AS day_of_month, dayname(full_date) AS day_name,
       isodow(full_date) >= 6 AS is_weekend
FROM (
    SELECT unnest(generate_series(min(OrderDate)::date, max(OrderDate)::date, INTERVAL 1 DAY))::date
               AS full_date
    FROM silver_order_header)
