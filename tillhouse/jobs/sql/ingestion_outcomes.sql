WITH files AS (
    SELECT folder, file_name, turn
    FROM (SELECT DISTINCT folder FROM csv_records),
         (VALUES ('customers.csv', 1), ('products.csv', 2), ('orders.csv', 3)) expected (file_name, turn)
),
failures AS (
    SELECT DISTINCT folder, file_name, if(file_present, 'missing_columns', 'missing_file') AS failure
    FROM $missing_columns
    WHERE needed_by = 'ingest'
),
contents AS (
    SELECT folder, file_name,
        count(*) FILTER (NOT is_header) AS row_count,
        max(len(names)) AS column_count,
        coalesce(sum(len(names) - list_count(texts)) FILTER (NOT is_header), 0)::BIGINT AS null_cells
    FROM $csv_fields
    WHERE len(fields) <= len(names)
    GROUP BY ALL
),
judged AS (
    SELECT folder, file_name,
        if(count(failure) OVER (PARTITION BY folder ORDER BY turn ROWS BETWEEN 2 PRECEDING AND 1 PRECEDING) > 0,
           'skipped', coalesce(failure, 'ok')) AS outcome
    FROM files LEFT JOIN failures USING (folder, file_name)
)
SELECT j.*, row_count, column_count, null_cells
FROM judged j LEFT JOIN contents c ON j.folder = c.folder AND j.file_name = c.file_name AND outcome = 'ok'
