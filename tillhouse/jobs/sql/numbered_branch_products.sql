SELECT
    record_no AS row_no,
    folder,
    texts[list_position(names, 'product_id')] AS product_id,
    texts[list_position(names, 'product_name')] AS product_name,
    texts[list_position(names, 'category')] AS category,
    texts[list_position(names, 'brand')] AS brand,
    numbers[list_position(names, 'cost_price')] AS cost_price,
    numbers[list_position(names, 'sell_price')] AS sell_price
FROM $csv_fields
WHERE file_name = 'products.csv' AND NOT is_header AND len(fields) <= len(names)
