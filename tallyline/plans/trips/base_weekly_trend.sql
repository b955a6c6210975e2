WITH weeks AS (
    SELECT base, trip_date - dayofweek(trip_date)::INTEGER AS week_start,
           count(*)::INTEGER AS n_days, sum(trips)::BIGINT AS trips
    FROM trip_days
    GROUP BY ALL
)
SELECT this.base, this.week_start, this.n_days, this.trips,
       this.trips - max(other.trips) FILTER (other.week_start = this.week_start - 7)
           AS trips_change,
       sum(other.trips)::BIGINT AS trips_four_weeks
FROM weeks AS this
JOIN weeks AS other
    ON other.base = this.base AND this.week_start - other.week_start BETWEEN 0 AND 21
GROUP BY this.base, this.week_start, this.n_days, this.trips
