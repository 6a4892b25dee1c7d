SELECT DISTINCT UserID, EventType, EventDate, Severity, login AS UpdatedBy, Message
FROM standardized_event_log
