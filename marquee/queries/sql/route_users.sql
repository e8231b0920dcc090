-- Each known user's number of ratings and strategy.
-- uses: current_ratings
SELECT user_id, count(movie_id) AS rating_count,
       CASE WHEN rating_count < 3 THEN 'popularity' WHEN rating_count < 10 THEN 'hybrid'
            ELSE 'collaborative_primary' END AS strategy
FROM (SELECT user_id FROM ratings UNION SELECT user_id FROM rec_requests WHERE user_id IS NOT NULL)
LEFT JOIN current_ratings USING (user_id)
GROUP BY user_id
