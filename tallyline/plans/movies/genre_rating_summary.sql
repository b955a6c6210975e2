SELECT genre, count(DISTINCT movie_id) AS n_movies,
       count(DISTINCT movie_id) FILTER (rating IS NOT NULL) AS n_rated_movies,
       count(rating) AS n_ratings, count(DISTINCT user_id) AS n_users, avg(rating) AS avg_rating
FROM movie_genres LEFT JOIN given_ratings USING (movie_id)
GROUP BY genre
