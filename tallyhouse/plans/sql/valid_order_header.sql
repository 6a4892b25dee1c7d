SELECT * FROM standardized_order_header
WHERE SalesOrderID IS NOT NULL AND OrderDate IS NOT NULL
  AND SubTotal >= 0 AND TaxAmt >= 0 AND Freight >= 0 AND TotalDue >= 0
