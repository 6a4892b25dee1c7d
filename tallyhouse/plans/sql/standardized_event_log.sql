SELECT UserID, trim(EventType, ' ') AS EventType, Severity, trim(Message, ' ') AS Message,
       trim(UpdatedBy, ' ') AS login,
       try_cast(regexp_extract(
           nullif(regexp_replace(trim(COLUMNS('^(EventDate|UpdatedBy)$'), ' '), '^0000.*', ''), ''),
           '^\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?$') AS timestamp)
FROM raw_event_log
