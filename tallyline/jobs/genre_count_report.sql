SELECT genre, count(*) AS n, genre || chr(9) || n AS report_line
FROM (SELECT unnest(genres) AS genre FROM movies)
GROUP BY genre
