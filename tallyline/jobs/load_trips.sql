SELECT line_id, delivered_on, base, trip_date, weekday, active_vehicles, trips FROM trip_log
