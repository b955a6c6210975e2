SELECT rated_at::DATE AS rated_on, genre, count(*) AS n_ratings, avg(rating) AS avg_rating
FROM given_ratings JOIN movie_genres USING (movie_id)
WHERE delivered_on - rated_at::DATE <= 62
GROUP BY ALL
