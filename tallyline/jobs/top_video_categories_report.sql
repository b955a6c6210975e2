SELECT category, avg_rating,
       (row_number() OVER (ORDER BY round(avg_rating, 9), category))::INTEGER AS line_no,
       category || ' ' || avg_text AS report_line
FROM (
    SELECT * FROM {{category_rating_means}} ORDER BY round(avg_rating, 9) DESC, category LIMIT 10
)
