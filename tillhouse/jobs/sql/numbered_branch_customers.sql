SELECT
    record_no AS row_no,
    folder,
    texts[list_position(names, 'customer_id')] AS customer_id,
    texts[list_position(names, 'name')] AS name,
    texts[list_position(names, 'email')] AS email,
    texts[list_position(names, 'phone')] AS phone,
    texts[list_position(names, 'city')] AS city,
    texts[list_position(names, 'segment')] AS segment,
    numbers[list_position(names, 'age')] AS age,
    texts[list_position(names, 'signup_date')] AS signup_date
FROM $csv_fields
WHERE file_name = 'customers.csv' AND NOT is_header AND len(fields) <= len(names)
