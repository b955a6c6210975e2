-- The mean in tenths is rounded half up in integer arithmetic.
WITH best AS (
    SELECT movie_id, title, sum(rating) / count(*) AS avg_rating,
           sign(sum(rating)) * ((20 * abs(sum(rating)) + count(*)) // (2 * count(*))) AS tenths
    FROM movie_genres JOIN given_ratings USING (movie_id)
    WHERE genre = 'Fantasy'
    GROUP BY movie_id, title
    ORDER BY avg_rating DESC, movie_id
    LIMIT 100
)
SELECT movie_id, title, avg_rating,
       (row_number() OVER (ORDER BY avg_rating, movie_id))::INTEGER AS line_no,
       title || chr(9) || printf('%.1f', tenths / 10) AS report_line
FROM best
