SELECT table_name, column_name, row_count - texts AS null_rows, parsed_rows,
       texts - parsed_rows AS failed_rows, min_value, max_value
FROM (
    SELECT 'SalesOrderHeader', 'OrderDate', (SELECT count(OrderDate) FROM raw_order_header),
           count(*), count(OrderDate), min(OrderDate), max(OrderDate)
    FROM standardized_order_header
    UNION ALL
    SELECT 'SalesOrderHeader', 'DueDate', (SELECT count(DueDate) FROM raw_order_header),
           count(*), count(DueDate), min(DueDate), max(DueDate)
    FROM standardized_order_header
    UNION ALL
    SELECT 'SalesOrderHeader', 'ShipDate', (SELECT count(ShipDate) FROM raw_order_header),
           count(*), count(ShipDate), min(ShipDate), max(ShipDate)
    FROM standardized_order_header
    UNION ALL
    SELECT 'EventLog', 'EventDate', (SELECT count(EventDate) FROM raw_event_log),
           count(*), count(EventDate), min(EventDate), max(EventDate)
    FROM standardized_event_log
    UNION ALL
    SELECT 'EventLog', 'UpdatedBy', (SELECT count(UpdatedBy) FROM raw_event_log),
           count(*), count(UpdatedBy), min(UpdatedBy), max(UpdatedBy)
    FROM standardized_event_log
) AS columns (table_name, column_name, texts, row_count, parsed_rows, min_value, max_value)
