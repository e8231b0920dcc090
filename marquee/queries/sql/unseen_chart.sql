-- For every valid request, all movies that it has not seen, with their trending place.
-- uses: seen_movies, trending_chart
SELECT * FROM (SELECT * FROM routed_requests, trending_chart) ANTI JOIN seen_movies USING (request_id, movie_id)
