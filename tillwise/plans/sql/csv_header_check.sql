WITH headers AS (
    SELECT file_name,
           [regexp_replace(piece, '^\s+|\s+$', '', 'g') FOR piece IN string_split(line_text, ',')]
               AS column_names
    FROM till_exports WHERE line_no = 1
)
SELECT file_name, column_names,
       column_names IS NOT DISTINCT FROM
           ['OrderID', 'CustomerID', 'QtyOrdered', 'ProductID', 'CategoryID', 'ProductDesc'] AS header_ok,
       count(*) FILTER (is_valid) AS valid_lines,
       count(*) FILTER (NOT is_valid) AS invalid_lines
FROM (SELECT DISTINCT file_name FROM till_exports)
LEFT JOIN headers USING (file_name)
LEFT JOIN till_records USING (file_name)
GROUP BY ALL
