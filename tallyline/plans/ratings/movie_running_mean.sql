SELECT line_id, movie_id, rated_at, count(*) OVER so_far AS n_so_far,
       avg(rating) OVER so_far AS mean_so_far
FROM given_ratings
WHERE rated_at IS NOT NULL
WINDOW so_far AS (PARTITION BY movie_id ORDER BY rated_at, line_id)
