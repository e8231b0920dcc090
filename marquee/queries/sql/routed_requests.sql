-- The valid requests with their user's strategy.
-- uses: validate_requests, route_users
SELECT request_id, user_id, num_recommendations AS k, preferred_genres, strategy
FROM validate_requests JOIN route_users USING (user_id) WHERE valid
