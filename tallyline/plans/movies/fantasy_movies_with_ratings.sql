SELECT movie_id, line_id AS rating_line_id, title, user_id, rating
FROM movie_genres LEFT JOIN ratings USING (movie_id)
WHERE genre = 'Fantasy'
