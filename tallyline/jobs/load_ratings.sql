SELECT line_id, delivered_on, user_id, movie_id, rating, extra, rated_at FROM ratings
