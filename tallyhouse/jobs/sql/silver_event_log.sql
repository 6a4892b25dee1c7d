SELECT DISTINCT UserID, EventType, EventDate, Severity, UpdatedBy, Message,
       'dbo' AS _source_schema, 'EventLog' AS _source_table, 'bronze' AS _source_layer
FROM standardized_event_log
