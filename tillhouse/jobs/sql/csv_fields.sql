-- Every record that is not blank, split into fields, beside its file's header.
WITH filled AS (
    SELECT *, record_no = min(record_no) OVER (PARTITION BY folder, file_name) AS is_header
    FROM csv_records
    WHERE NOT regexp_full_match(record_text, '[ \t\r\n]*')
      AND file_name IN ('customers.csv', 'products.csv', 'orders.csv')
),
split AS (
    SELECT *,
        [if(regexp_full_match(field, '(?s)".*"'), replace(field[2:-2], '""', '"'), field)
         FOR field IN regexp_extract_all(
             if(is_header, regexp_replace(record_text, '^\x{FEFF}', ''), record_text) || ',',
             '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM filled
)
SELECT
    r.*,
    h.fields AS names,
    [if(list_contains(['', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA',
                       '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'], field), NULL, field)
     FOR field IN r.fields] AS texts,
    [if(regexp_full_match(field, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'), try_cast(field AS DOUBLE), NULL)
     FOR field IN r.fields] AS numbers
FROM split r JOIN split h ON h.is_header AND h.folder = r.folder AND h.file_name = r.file_name
