WITH listings AS (
    SELECT *,
           row_number() OVER (PARTITION BY movie_id ORDER BY delivered_on) = 1 AS is_first,
           lead(delivered_on) OVER (PARTITION BY movie_id ORDER BY delivered_on) AS replaced_on
    FROM (
        SELECT * FROM movies
        QUALIFY row_number() OVER (PARTITION BY movie_id, delivered_on ORDER BY line_id DESC) = 1
    )
)
SELECT r.line_id, r.user_id, r.movie_id, r.rating,
       CASE WHEN l.delivered_on <= r.delivered_on THEN 'listed'
            WHEN l.delivered_on > r.delivered_on THEN 'waited'
            ELSE 'unlisted' END AS status,
       l.title, l.genres
FROM ratings r
LEFT JOIN listings l
    ON l.movie_id = r.movie_id
    AND if(l.is_first, DATE '-infinity', l.delivered_on) <= r.delivered_on
    AND r.delivered_on < coalesce(l.replaced_on, DATE 'infinity')
