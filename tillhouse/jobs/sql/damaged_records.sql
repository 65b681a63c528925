WITH checked AS (
    SELECT *,
        CASE file_name WHEN 'customers.csv' THEN ['age'] WHEN 'products.csv' THEN ['cost_price', 'sell_price']
                       ELSE ['quantity', 'discount', 'revenue'] END AS number_columns
    FROM $csv_fields
    WHERE NOT is_header
),
judged AS (
    SELECT record_no, folder, file_name, record_text,
        CASE WHEN len(fields) > len(names) THEN 'too_many_fields'
             WHEN len(fields) < len(names) THEN 'too_few_fields'
             WHEN list_bool_or([texts[list_position(names, c)] IS NOT NULL AND numbers[list_position(names, c)] IS NULL
                                FOR c IN number_columns]) THEN 'bad_number'
             WHEN file_name = 'orders.csv' AND numbers[list_position(names, 'quantity')] % 1 <> 0 THEN 'bad_number'
        END AS reason
    FROM checked
)
SELECT * FROM judged WHERE reason IS NOT NULL
