SELECT movie_id, title, genres, line_id,
       min(delivered_on) OVER movie AS first_delivered_on, count(*) OVER movie AS n_lines
FROM movies
WINDOW movie AS (PARTITION BY movie_id)
QUALIFY line_id = max(line_id) OVER movie
