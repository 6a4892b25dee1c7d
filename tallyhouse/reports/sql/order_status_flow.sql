WITH dated AS (
    SELECT * FROM valid_order_header AS version
    WHERE ModifiedDate IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY SalesOrderID, ModifiedDate ORDER BY version) = 1
), starts AS (
    SELECT *, lag(Status) OVER (PARTITION BY SalesOrderID ORDER BY ModifiedDate) AS from_status
    FROM dated
    WHERE Status IS NOT NULL
    QUALIFY Status IS DISTINCT FROM from_status
), stays AS (
    SELECT *, ModifiedDate::date - lag(ModifiedDate::date) OVER (
        PARTITION BY SalesOrderID ORDER BY ModifiedDate) AS days
    FROM starts
)
SELECT from_status, Status AS to_status, count(*) AS changes, avg(days) AS mean_days,
       max(days)::int AS max_days
FROM stays
WHERE from_status IS NOT NULL
GROUP BY ALL
