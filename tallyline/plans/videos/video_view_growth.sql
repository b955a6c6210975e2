WITH sightings AS (
    SELECT video_id, delivered_on, arg_max(views, line_id) AS views
    FROM videos
    WHERE views IS NOT NULL
    GROUP BY video_id, delivered_on
)
SELECT video_id, delivered_on, lag(delivered_on) OVER history AS previous_delivered_on,
       views - lag(views) OVER history AS views_gained,
       views_gained / (delivered_on - previous_delivered_on) AS views_per_day
FROM sightings
WINDOW history AS (PARTITION BY video_id ORDER BY delivered_on)
QUALIFY previous_delivered_on IS NOT NULL
