SELECT *, '(' || concat_ws(',', base, weekday, trips, active_vehicles) || ')' AS report_line
FROM (
    SELECT base, weekday,
           sum(trips)::BIGINT AS trips, sum(active_vehicles)::BIGINT AS active_vehicles
    FROM typed_trips
    WHERE NOT is_strict
    GROUP BY ALL
)
