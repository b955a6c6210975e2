SELECT line_id, delivered_on, video_id, uploader, category, seconds, views, related, rating
FROM videos
