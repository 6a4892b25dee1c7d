SELECT SalesOrderID, CustomerID, SellerID,
       try_cast(regexp_extract(
           nullif(regexp_replace(trim(COLUMNS('^(Order|Due|Ship)Date$'), ' '), '^0000.*', ''), ''),
           '^\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?$') AS timestamp),
       Status, OnlineOrderFlag, trim(ShipMethod, ' ') AS ShipMethod,
       SubTotal, TaxAmt, Freight, TotalDue, trim(OrderNote, ' ') AS OrderNote, ModifiedDate
FROM raw_order_header
