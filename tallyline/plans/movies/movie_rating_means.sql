-- The mean in tenths is rounded half up in integer arithmetic.
SELECT movie_id, title, n AS n_ratings, total / n AS avg_rating,
       printf('%.1f', sign(total) * ((20 * abs(total) + n) // (2 * n)) / 10) AS avg_text
FROM (
    SELECT movie_id, title, count(rating) AS n, sum(rating) AS total
    FROM movie_titles LEFT JOIN ratings USING (movie_id)
    GROUP BY movie_id, title
)
