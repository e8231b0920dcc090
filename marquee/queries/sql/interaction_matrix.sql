-- The ratings of users with at least three, with dense indexes.
-- uses: current_ratings
SELECT user_id, movie_id, rating,
       dense_rank() OVER (ORDER BY user_id) - 1 AS user_index, dense_rank() OVER (ORDER BY movie_id) - 1 AS movie_index
FROM (SELECT * FROM current_ratings QUALIFY count(*) OVER (PARTITION BY user_id) >= 3)
