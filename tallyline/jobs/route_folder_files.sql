-- This takes other_lines to hold no file named movies.dat or ratings.dat.
SELECT delivered_on, file_name, routed_to, count(*) AS n_lines,
       count(*) FILTER (is_valid) AS n_valid
FROM (
    SELECT delivered_on, 'movies.dat' AS file_name, 'movies' AS routed_to, is_valid
    FROM movie_fields
    UNION ALL SELECT delivered_on, 'ratings.dat', 'ratings', is_valid FROM rating_fields
    UNION ALL SELECT delivered_on, file_name, 'ignored', false FROM other_lines
)
GROUP BY ALL
