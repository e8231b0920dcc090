-- The movies that a request likes or its user has rated.
-- uses: routed_requests, resolve_titles
SELECT request_id, movie_id FROM routed_requests JOIN current_ratings USING (user_id)
UNION SELECT request_id, movie_id FROM resolve_titles WHERE movie_id IS NOT NULL
