SELECT table_name, delivered_on, count(*) AS n_lines,
       count(*) FILTER (is_valid) AS n_valid,
       count(*) FILTER (len(f) = 0) AS n_empty,
       count(*) FILTER (len(f) > 0 AND NOT is_valid) AS n_malformed,
       count(*) FILTER (is_valid AND line_id > first_id) AS n_repeated
FROM (SELECT *, min(line_id) OVER (PARTITION BY table_name, line) AS first_id FROM all_fields)
GROUP BY ALL
