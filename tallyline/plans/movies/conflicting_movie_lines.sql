SELECT movie_id, count(DISTINCT (title, genres)) AS n_versions, min(title) AS smallest_title,
       arg_max(title, line_id) AS last_title, count(DISTINCT genres) > 1 AS genres_differ
FROM movies
GROUP BY movie_id
HAVING n_versions > 1
