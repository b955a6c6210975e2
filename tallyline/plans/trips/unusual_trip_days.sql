WITH usual AS (
    SELECT base, weekday, median(trips::DOUBLE) AS usual_trips
    FROM trip_days
    GROUP BY base, weekday
    HAVING count(*) >= 5 AND usual_trips > 0
)
SELECT base, trip_date, trips, usual_trips
FROM trip_days JOIN usual USING (base, weekday)
WHERE trips > 2 * usual_trips OR trips < usual_trips / 2
