-- Each valid feedback event once.
SELECT DISTINCT event_id, ts, user_id, movie_title, action, rating FROM feedback
WHERE user_id IS NOT NULL AND movie_title IS NOT NULL AND action IS NOT NULL AND coalesce(rating BETWEEN 1 AND 5, true)
