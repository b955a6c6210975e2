SELECT DISTINCT user_id, movie_id, rating, extra FROM ratings
