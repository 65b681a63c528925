SELECT
    record_no AS row_no,
    folder,
    texts[list_position(names, 'order_id')] AS order_id,
    texts[list_position(names, 'customer_id')] AS customer_id,
    texts[list_position(names, 'product_id')] AS product_id,
    texts[list_position(names, 'order_date')] AS order_date,
    ([if(n = floor(n), try_cast(n AS BIGINT), NULL) FOR n IN numbers])[list_position(names, 'quantity')] AS quantity,
    numbers[list_position(names, 'discount')] AS discount,
    numbers[list_position(names, 'revenue')] AS revenue,
    texts[list_position(names, 'shipping_city')] AS shipping_city,
    texts[list_position(names, 'status')] AS status,
    texts[list_position(names, 'channel')] AS channel,
    texts[list_position(names, 'payment_method')] AS payment_method
FROM $csv_fields
WHERE file_name = 'orders.csv' AND NOT is_header AND len(fields) <= len(names)
