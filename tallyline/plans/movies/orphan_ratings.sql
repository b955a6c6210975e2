SELECT movie_id, count(*) AS n_lines, count(DISTINCT user_id) AS n_users,
       min(delivered_on) AS first_delivered_on
FROM ratings
WHERE movie_id NOT IN (SELECT movie_id FROM movies)
GROUP BY movie_id
