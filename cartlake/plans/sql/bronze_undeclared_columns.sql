WITH records AS (
    SELECT file_name, lines[1] AS head, unnest(lines[2:]) AS fields, generate_subscripts(lines[2:], 1) AS record_no
    FROM upload_lines
), named AS (
    SELECT *, unnest(list_distinct(head)) AS column_name
    FROM records JOIN declared_columns ON ends_with(file_name, dataset || '_dataset.csv')
)
SELECT dataset, file_name, record_no, column_name, nullif(fields[list_position(head, 'order_id')], '') AS order_id,
       nullif(fields[list_position(head, column_name)], '') AS column_value
FROM named
WHERE column_name <> '' AND NOT list_contains(expected, column_name)
