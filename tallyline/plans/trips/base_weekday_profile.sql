SELECT base, weekday, count(*) AS n_days, sum(trips) / count(*) AS avg_trips,
       sum(trips) / nullif(sum(active_vehicles), 0) AS trips_per_vehicle,
       (row_number() OVER (
           PARTITION BY base ORDER BY avg_trips DESC, dayofweek(trip_date)
       ))::INTEGER AS place
FROM trip_days
GROUP BY base, weekday, dayofweek(trip_date)
