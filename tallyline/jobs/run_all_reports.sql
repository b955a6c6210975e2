SELECT 'genre_count_report' AS report, report_line FROM {{genre_count_report}}
UNION ALL SELECT 'genre_count_loose_report', report_line FROM {{genre_count_loose_report}}
UNION ALL SELECT 'base_weekday_report', report_line FROM {{base_weekday_report}}
UNION ALL SELECT 'base_weekday_loose_report', report_line FROM {{base_weekday_loose_report}}
UNION ALL SELECT 'top_fantasy_movies_report', report_line FROM {{top_fantasy_movies_report}}
UNION ALL SELECT 'top_video_categories_report', report_line FROM {{top_video_categories_report}}
