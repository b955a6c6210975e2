WITH totals AS (
    SELECT date_trunc('month', rated_at)::DATE AS month_start, movie_id, title,
           count(*) AS n_ratings, avg(rating) AS avg_rating
    FROM given_ratings JOIN movie_titles USING (movie_id)
    WHERE rated_at IS NOT NULL
    GROUP BY ALL
),
chart AS (
    SELECT *,
           row_number() OVER (PARTITION BY month_start ORDER BY n_ratings DESC, movie_id) AS place
    FROM totals
    QUALIFY place <= 10
)
SELECT this.month_start, this.movie_id, this.place::INTEGER AS place, this.title, this.n_ratings,
       this.avg_rating, previous.place::INTEGER AS previous_place
FROM chart AS this
LEFT JOIN chart AS previous
    ON previous.movie_id = this.movie_id AND previous.month_start = this.month_start - to_months(1)
