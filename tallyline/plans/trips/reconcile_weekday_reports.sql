SELECT base, weekday, s.trips AS strict_trips, s.active_vehicles AS strict_vehicles,
       l.trips AS loose_trips, l.active_vehicles AS loose_vehicles
FROM {{base_weekday_report}} AS s
FULL JOIN {{base_weekday_loose_report}} AS l USING (base, weekday)
WHERE s.trips IS DISTINCT FROM l.trips OR s.active_vehicles IS DISTINCT FROM l.active_vehicles
