WITH RECURSIVE contacts AS (
    SELECT CustomerID AS id,
           'e-mail ' || translate(
               EmailAddress, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS contact
    FROM silver_customer WHERE EmailAddress <> ''
    UNION ALL
    SELECT CustomerID, 'phone ' || regexp_replace(Phone, '[^0-9]', '', 'g')
    FROM silver_customer WHERE regexp_matches(Phone, '[1-9]')
), links AS (
    SELECT a.id AS here, b.id AS there FROM contacts AS a JOIN contacts AS b USING (contact)
), reachable AS (
    SELECT CustomerID AS customer_id, CustomerID AS member FROM silver_customer
    UNION
    SELECT customer_id, there FROM reachable JOIN links ON here = member
)
SELECT customer_id, min(member) AS group_id, count(*) AS group_size FROM reachable GROUP BY ALL
