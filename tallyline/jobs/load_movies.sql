SELECT line_id, delivered_on, movie_id, title, genres FROM movies
