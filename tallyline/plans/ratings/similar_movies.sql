WITH seen AS (
    SELECT *, count(*) OVER (PARTITION BY movie_id) AS n_users
    FROM (SELECT DISTINCT user_id, movie_id FROM given_ratings)
),
pairs AS (
    SELECT a.movie_id, b.movie_id AS other_movie_id, count(*) AS n_shared,
           count(*) / (a.n_users + b.n_users - count(*)) AS similarity
    FROM seen AS a JOIN seen AS b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY a.movie_id, b.movie_id, a.n_users, b.n_users
    HAVING count(*) >= 3
)
SELECT movie_id, other_movie_id,
       (row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, other_movie_id))::INTEGER
           AS place,
       n_shared, similarity
FROM pairs
QUALIFY place <= 10
