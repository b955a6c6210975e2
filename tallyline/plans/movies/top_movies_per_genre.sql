SELECT genre, movie_id, (row_number() OVER best_first)::INTEGER AS place,
       title, n_ratings, avg_rating
FROM (
    SELECT genre, movie_id, title, count(*) AS n_ratings, sum(rating) / count(*) AS avg_rating
    FROM movie_genres JOIN given_ratings USING (movie_id)
    GROUP BY ALL
)
WHERE n_ratings >= 5
WINDOW best_first AS (PARTITION BY genre ORDER BY avg_rating DESC, movie_id)
QUALIFY place <= 10
