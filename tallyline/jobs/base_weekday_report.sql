-- The fallback date, 2024-01-02, is a Tuesday.
SELECT *, base || ',' || weekday || chr(9) || trips || ',' || active_vehicles AS report_line
FROM (
    SELECT base, if(trip_date IS NULL, 'TUE', weekday) AS weekday,
           sum(trips)::BIGINT AS trips, sum(active_vehicles)::BIGINT AS active_vehicles
    FROM trip_log
    GROUP BY ALL
)
