SELECT date_text,
       CASE
           WHEN trip_date IS NULL THEN 'bad'
           WHEN [month(trip_date), day(trip_date), year(trip_date)] = written THEN 'plain'
           ELSE 'rolled'
       END AS kind,
       trip_date, dayofweek(trip_date)::INTEGER AS weekday_index, weekday, count(*) AS n_lines
FROM trip_log
GROUP BY ALL
