WITH sent AS (SELECT base, weekday, count(*) AS n, sum(trips) AS trips FROM trip_log GROUP BY ALL),
kept AS (SELECT base, weekday, count(*) AS n, sum(trips) AS trips FROM trip_days GROUP BY ALL)
SELECT base, weekday, sent.n - kept.n AS n_superseded,
       sent.trips::BIGINT AS reported_trips, kept.trips::BIGINT AS current_trips,
       reported_trips - current_trips AS excess_trips
FROM sent JOIN kept USING (base, weekday)
WHERE n_superseded > 0
