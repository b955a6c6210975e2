WITH paused AS (
    SELECT *, epoch(rated_at) - epoch(lag(rated_at) OVER in_time) AS pause
    FROM ratings
    WHERE rated_at IS NOT NULL
    WINDOW in_time AS (PARTITION BY user_id ORDER BY rated_at, line_id)
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 1800) OVER in_time AS session_no
    FROM paused
    WINDOW in_time AS (PARTITION BY user_id ORDER BY rated_at, line_id)
)
SELECT user_id, min(rated_at) AS started_at, max(rated_at) AS ended_at, count(*) AS n_lines,
       avg(rating) AS avg_rating
FROM numbered
GROUP BY user_id, session_no
