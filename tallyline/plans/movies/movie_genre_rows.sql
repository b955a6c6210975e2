SELECT line_id, generate_subscripts(genres, 1)::INTEGER AS genre_no, movie_id,
       unnest(genres) AS genre
FROM movies
