SELECT genre, n FROM {{genre_count_report}}
