SELECT base, trip_date, active_vehicles, trips, line_id, n_lines FROM trip_days
