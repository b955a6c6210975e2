SELECT ['base_month', 'base', 'month', 'all'][grouping(base, month_start) + 1] AS grain,
       base, month_start, coalesce(sum(trips), 0)::BIGINT AS trips,
       coalesce(sum(active_vehicles), 0)::BIGINT AS active_vehicles, count(DISTINCT base) AS n_bases
FROM (SELECT *, date_trunc('month', trip_date)::DATE AS month_start FROM trip_log)
WHERE trip_date IS NOT NULL
GROUP BY CUBE (base, month_start)
