SELECT * FROM till_lines WHERE category IS DISTINCT FROM 'DELIVERY'
