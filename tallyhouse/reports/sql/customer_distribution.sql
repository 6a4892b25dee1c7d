SELECT attribute, coalesce(nullif(value, ''), 'Unknown') AS attribute_value, count(*) AS customers,
       count(*) / (SELECT count(*) FROM dim_customer) AS share
FROM (
    SELECT unnest(['title', 'gender', 'country_region']) AS attribute,
           unnest([d.title, Gender, country_region]) AS value
    FROM dim_customer AS d JOIN silver_customer ON CustomerID = customer_id)
GROUP BY attribute, attribute_value
