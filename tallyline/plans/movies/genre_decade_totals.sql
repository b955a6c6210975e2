WITH years AS (
    SELECT movie_id,
           TRY_CAST(regexp_extract(title, '\(([0-9]{4})\)[\x00-\x20]*$', 1) AS INTEGER) AS year
    FROM movie_titles
),
lines AS (
    SELECT genre, coalesce(year - year % 10, -1) AS decade, movie_id, line_id, rating
    FROM movie_genres JOIN years USING (movie_id) LEFT JOIN given_ratings USING (movie_id)
),
once_per_grain AS (
    SELECT 'genre_decade' AS grain, genre, decade, movie_id, line_id, rating FROM lines
    UNION SELECT 'genre', genre, NULL, movie_id, line_id, rating FROM lines
    UNION SELECT 'decade', NULL, decade, movie_id, line_id, rating FROM lines
    UNION SELECT 'all', NULL, NULL, movie_id, line_id, rating FROM lines
    UNION SELECT 'all', NULL, NULL, NULL, NULL, NULL
)
SELECT grain, genre, decade, count(DISTINCT movie_id) AS n_movies, count(rating) AS n_ratings,
       avg(rating) AS avg_rating
FROM once_per_grain
GROUP BY ALL
