WITH dated AS (
    SELECT * FROM valid_customer AS version
    WHERE ModifiedDate IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY CustomerID, ModifiedDate ORDER BY version) = 1
), starts AS (
    SELECT *, [Title, FirstName, LastName, CompanyName, EmailAddress, Phone] AS tracked
    FROM dated
    QUALIFY tracked IS DISTINCT FROM
            lag(tracked) OVER (PARTITION BY CustomerID ORDER BY ModifiedDate)
)
SELECT CustomerID AS customer_id, (row_number() OVER in_time)::int AS version_number,
       Title AS title, FirstName AS first_name, LastName AS last_name,
       CompanyName AS company_name, EmailAddress AS email_address, Phone AS phone,
       ModifiedDate AS valid_from, lead(ModifiedDate) OVER in_time AS valid_to,
       valid_to IS NULL AS is_current
FROM starts
WINDOW in_time AS (PARTITION BY CustomerID ORDER BY ModifiedDate)
