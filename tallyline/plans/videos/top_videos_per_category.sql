SELECT category, video_id, (row_number() OVER best_first)::INTEGER AS place, rating, views
FROM current_videos
WINDOW best_first AS (PARTITION BY category ORDER BY rating DESC, views DESC NULLS LAST, video_id)
QUALIFY place <= 10
