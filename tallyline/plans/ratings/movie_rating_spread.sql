SELECT movie_id, count(*) AS n_ratings,
       [
           count(*) FILTER (rating = 1), count(*) FILTER (rating = 2), count(*) FILTER (rating = 3),
           count(*) FILTER (rating = 4), count(*) FILTER (rating = 5)
       ] AS stars,
       count(*) FILTER (rating NOT BETWEEN 1 AND 5) AS n_other,
       median(rating::DOUBLE) AS median_rating, stddev_pop(rating) AS stddev_rating
FROM given_ratings
GROUP BY movie_id
