SELECT category, n_lines, avg_rating
FROM {{category_rating_means}}
ORDER BY round(avg_rating, 9) DESC, category
LIMIT 10
