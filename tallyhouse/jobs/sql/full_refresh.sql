SELECT 'bronze' AS layer, schema_name, table_name, row_count FROM ingest_bronze
UNION ALL SELECT 'silver', schema_name, table_name, silver_rows FROM bronze_to_silver
UNION ALL SELECT unnest(['gold', 'view']), 'SalesLT', table_name, rows_written FROM silver_to_gold
