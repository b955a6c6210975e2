SELECT base, trip_date + 1 AS gap_start,
       lead(trip_date) OVER (PARTITION BY base ORDER BY trip_date) - 1 AS gap_end,
       (gap_end - trip_date)::INTEGER AS n_days
FROM trip_days
QUALIFY n_days > 0
