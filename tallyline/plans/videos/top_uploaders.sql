WITH uploaders AS (
    SELECT uploader, count(*) AS n_videos, coalesce(sum(views), 0)::BIGINT AS total_views,
           avg(rating) AS avg_rating, first(category ORDER BY n DESC, category) AS main_category
    FROM (SELECT *, count(*) OVER (PARTITION BY uploader, category) AS n FROM current_videos)
    GROUP BY uploader
)
SELECT uploader, (row_number() OVER (ORDER BY total_views DESC, uploader))::INTEGER AS place,
       n_videos, total_views, avg_rating, main_category
FROM uploaders
QUALIFY place <= 100
