SELECT delivered_on, count(*) AS n_ratings,
       quantile_disc(days, 0.5)::INTEGER AS p50_days,
       quantile_disc(days, 0.99)::INTEGER AS p99_days,
       count(*) FILTER (days > 62) AS n_too_late
FROM (SELECT delivered_on, delivered_on - rated_at::DATE AS days FROM given_ratings)
WHERE days IS NOT NULL
GROUP BY delivered_on
