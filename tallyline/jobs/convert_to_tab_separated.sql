SELECT table_name, line_id, replace(replace(line, chr(9), ' '), '::', chr(9)) AS converted_line
FROM (
    SELECT 'movie_lines' AS table_name, line_id, line FROM movie_lines
    UNION ALL SELECT 'rating_lines', line_id, line FROM rating_lines
)
WHERE line <> ''
