-- The records of every upload as lists of values, header first.
SELECT file_name, [
    [if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
     FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)]
    FOR line IN regexp_split_to_array(regexp_replace(file_text, '^\x{FEFF}', ''), '\r?\n')
    IF trim(line, ' ') <> ''] AS lines
FROM inbox_files
