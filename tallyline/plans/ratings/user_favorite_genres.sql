WITH counted AS (SELECT * FROM given_ratings JOIN movie_genres USING (movie_id)),
users AS (SELECT user_id, count(DISTINCT line_id) AS n_lines FROM counted GROUP BY user_id)
SELECT user_id, genre, count(*) AS n_ratings, sum(rating) / count(*) AS avg_rating,
       count(*) / n_lines AS share
FROM counted JOIN users USING (user_id)
GROUP BY user_id, genre, n_lines
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY n_ratings DESC, avg_rating DESC, genre) = 1
