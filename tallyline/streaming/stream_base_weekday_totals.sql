SELECT base, weekday, sum(trips)::BIGINT AS trips, sum(active_vehicles)::BIGINT AS active_vehicles
FROM trip_log
GROUP BY base, weekday
