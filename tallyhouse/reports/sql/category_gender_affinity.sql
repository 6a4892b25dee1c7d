WITH cells AS (
    SELECT product_category, gender, count(DISTINCT customer_id) AS found
    FROM labelled_sales
    WHERE customer_id IN (SELECT CustomerID FROM silver_customer)
    GROUP BY ALL
), genders AS (
    SELECT coalesce(nullif(Gender, ''), 'Unknown') AS gender, count(*) AS customers,
           sum(count(*)) OVER () AS everyone
    FROM silver_customer GROUP BY 1
), grid AS (
    SELECT product_category, sum(found) AS all_buyers,
           unnest((SELECT list(gender) FROM genders)) AS gender
    FROM cells GROUP BY product_category
)
SELECT product_category, gender, buyers, customers, reach, reach / nullif(other_reach, 0) AS lift,
       (reach - other_reach)
           / nullif(sqrt(pooled * (1 - pooled) * everyone / customers / others), 0) AS z_score
FROM (
    SELECT *, coalesce(found, 0) AS buyers, nullif(everyone - customers, 0) AS others,
           buyers / customers AS reach, (all_buyers - buyers) / others AS other_reach,
           all_buyers / everyone AS pooled
    FROM grid JOIN genders USING (gender) LEFT JOIN cells USING (product_category, gender))
