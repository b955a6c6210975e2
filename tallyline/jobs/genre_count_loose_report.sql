WITH last_fields AS (
    SELECT rtrim(list_filter(string_split(line, '::'), lambda x: x <> '')[-1], '|') AS genres
    FROM movie_lines
)
SELECT genre, count(*) AS n, '(' || genre || ',' || n || ')' AS report_line
FROM (SELECT unnest(string_split(genres, '|')) AS genre FROM last_fields WHERE genres <> '')
GROUP BY genre
