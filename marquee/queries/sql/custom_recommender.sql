-- For new users: the unseen movies with the most fans.
-- uses: unseen_chart
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY coalesce(likes, 0) DESC, movie_id)::INT AS rank,
       user_id, movie_id, coalesce(likes, 0) AS fans
FROM unseen_chart
LEFT JOIN (SELECT movie_id, count(*) AS likes FROM current_ratings WHERE rating >= 4 GROUP BY movie_id) USING (movie_id)
WHERE strategy = 'popularity' QUALIFY rank <= k
