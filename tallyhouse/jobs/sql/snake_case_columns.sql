SELECT *
FROM silver_product AS renamed (
    product_id, name, product_number, color, standard_cost, list_price, size, weight,
    product_category_id, product_model_id, sell_start_date, sell_end_date, discontinued_date,
    thumb_nail_photo, thumbnail_photo_file_name, rowguid, modified_date,
    source_schema, source_table, source_layer)
