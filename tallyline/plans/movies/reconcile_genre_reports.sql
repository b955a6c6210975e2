SELECT genre, coalesce(s.n, 0) AS strict_n, coalesce(l.n, 0) AS loose_n,
       loose_n - strict_n AS difference
FROM {{genre_count_report}} AS s FULL JOIN {{genre_count_loose_report}} AS l USING (genre)
WHERE difference <> 0
