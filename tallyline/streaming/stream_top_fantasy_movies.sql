SELECT movie_id, title, count(*) AS n_ratings, sum(rating) / count(*) AS avg_rating
FROM movie_genres JOIN given_ratings USING (movie_id)
WHERE genre = 'Fantasy'
GROUP BY movie_id, title
ORDER BY avg_rating DESC, movie_id
LIMIT 100
