WITH listed AS (SELECT * FROM movie_titles JOIN given_ratings USING (movie_id))
SELECT *, row_number() OVER (ORDER BY score DESC, movie_id) AS place
FROM (
    SELECT movie_id, title, count(*) AS n_ratings,
           (sum(rating) + 25 * (SELECT sum(rating) / count(*) FROM listed))
               / (count(*) + 25) AS score
    FROM listed
    GROUP BY movie_id, title
)
