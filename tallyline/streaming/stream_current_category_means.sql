SELECT category, count(*) AS n_videos, avg(rating) AS avg_rating
FROM current_videos
GROUP BY category
