WITH listings AS (
    SELECT * FROM movies
    QUALIFY row_number() OVER (PARTITION BY movie_id, delivered_on ORDER BY line_id DESC) = 1
),
changes AS (
    SELECT * FROM listings
    WINDOW in_time AS (PARTITION BY movie_id ORDER BY delivered_on)
    QUALIFY title IS DISTINCT FROM lag(title) OVER in_time
         OR genres IS DISTINCT FROM lag(genres) OVER in_time
)
SELECT movie_id, (row_number() OVER in_time)::INTEGER AS version_no, title, genres,
       delivered_on AS valid_from, lead(delivered_on) OVER in_time AS valid_to
FROM changes
WINDOW in_time AS (PARTITION BY movie_id ORDER BY delivered_on)
