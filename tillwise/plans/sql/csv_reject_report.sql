WITH numbered AS (
    SELECT file_name, line_no, line_text,
           row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS position,
           [trim(piece, ' ' || chr(9)) FOR piece IN string_split(line_text, ',')]
               = ['OrderID', 'CustomerID', 'QtyOrdered', 'ProductID', 'CategoryID', 'ProductDesc'] AS is_names
    FROM till_exports
),
judged AS (
    SELECT file_name, position, CASE
        WHEN NOT first(is_names) OVER (PARTITION BY file_name ORDER BY position) THEN 'wrong_header'
        WHEN position = 1 THEN NULL
        WHEN trim(line_text, ' ' || chr(9)) = '' THEN 'blank'
        WHEN is_names THEN 'repeated_header'
        WHEN NOT regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",\r\n]*),)*') THEN 'bad_quoting'
        WHEN len(fields) <> 6 THEN 'field_count'
        WHEN NOT is_valid THEN 'bad_quantity'
    END AS reason, line_text
    FROM numbered LEFT JOIN till_records USING (file_name, line_no, line_text)
)
FROM judged WHERE reason IS NOT NULL
