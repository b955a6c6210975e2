WITH sized AS (SELECT *, count(*) OVER (PARTITION BY genre) AS size FROM movie_genres)
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS n_movies,
       count(*) * (SELECT count(DISTINCT movie_id) FROM movie_genres) / (a.size * b.size) AS lift
FROM sized AS a JOIN sized AS b ON a.movie_id = b.movie_id AND a.genre < b.genre
GROUP BY a.genre, b.genre, a.size, b.size
