SELECT SalesOrderID AS sales_order_id, count(*) AS row_count,
       count(DISTINCT version) AS version_count,
       concat_ws(',',
           if(count(DISTINCT [CustomerID]) > 1, 'CustomerID', NULL),
           if(count(DISTINCT [SellerID]) > 1, 'SellerID', NULL),
           if(count(DISTINCT [OrderDate]) > 1, 'OrderDate', NULL),
           if(count(DISTINCT [DueDate]) > 1, 'DueDate', NULL),
           if(count(DISTINCT [ShipDate]) > 1, 'ShipDate', NULL),
           if(count(DISTINCT [Status]) > 1, 'Status', NULL),
           if(count(DISTINCT [OnlineOrderFlag]) > 1, 'OnlineOrderFlag', NULL),
           if(count(DISTINCT [ShipMethod]) > 1, 'ShipMethod', NULL),
           if(count(DISTINCT [SubTotal]) > 1, 'SubTotal', NULL),
           if(count(DISTINCT [TaxAmt]) > 1, 'TaxAmt', NULL),
           if(count(DISTINCT [Freight]) > 1, 'Freight', NULL),
           if(count(DISTINCT [TotalDue]) > 1, 'TotalDue', NULL),
           if(count(DISTINCT [OrderNote]) > 1, 'OrderNote', NULL)) AS differing_columns,
       count(ModifiedDate) = 0 OR count(DISTINCT version) FILTER (ModifiedDate = latest) > 1
           AS latest_is_tied
FROM (
    SELECT *, max(ModifiedDate) OVER (PARTITION BY SalesOrderID) AS latest
    FROM standardized_order_header
    WHERE SalesOrderID IS NOT NULL) AS version
GROUP BY SalesOrderID
HAVING differing_columns <> ''
