SELECT line_id, line
FROM ratings
WHERE movie_id IN (SELECT movie_id FROM movie_genres WHERE genre = 'Fantasy')
