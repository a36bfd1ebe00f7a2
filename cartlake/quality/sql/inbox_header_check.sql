WITH classed AS (
    SELECT file_name, dataset, expected, lines[1] AS head,
           CASE WHEN dataset IS NULL THEN 'ignored' WHEN head IS NULL THEN 'empty' WHEN head = expected THEN 'ok'
                WHEN list_sort(head) = list_sort(expected) THEN 'reordered' ELSE 'drifted' END AS verdict
    FROM upload_lines
    LEFT JOIN declared_columns ON ends_with(file_name, dataset || '_dataset.csv')
)
SELECT file_name, dataset, verdict,
       CASE WHEN verdict NOT IN ('ignored', 'empty') THEN
           coalesce(array_to_string(list_sort([n FOR n IN expected IF NOT list_contains(head, n)]), ','), '')
       END AS missing_columns,
       CASE WHEN verdict NOT IN ('ignored', 'empty') THEN coalesce(
           array_to_string(list_sort([n FOR n IN list_distinct(head) IF NOT list_contains(expected, n)]), ','), '')
       END AS extra_columns
FROM classed
