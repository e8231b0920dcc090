-- The stored ratings merged with those that feedback carries.
-- uses: current_ratings, movie_feedback
SELECT * FROM (
    SELECT *, 'stored' AS source FROM current_ratings
    UNION ALL SELECT user_id, movie_id, rating, ts, 'feedback' FROM movie_feedback WHERE rating IS NOT NULL
)
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, rating DESC, source DESC) = 1
