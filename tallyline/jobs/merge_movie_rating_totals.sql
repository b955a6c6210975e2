SELECT movie_id, count(*) AS n_ratings, sum(rating)::BIGINT AS rating_sum,
       rating_sum / n_ratings AS avg_rating, max(delivered_on) AS last_delivered_on
FROM given_ratings
GROUP BY movie_id
