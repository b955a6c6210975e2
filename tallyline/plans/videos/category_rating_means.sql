SELECT category, count(*) AS n_lines, avg(rating) AS avg_rating,
       round(avg_rating::DECIMAL(38, 9), 4)::VARCHAR AS avg_text,
       count(*) FILTER (rating = 0) AS n_zero, avg(rating) FILTER (rating <> 0) AS avg_nonzero
FROM videos
GROUP BY category
