-- Each request's best content picks.
-- uses: content_picks
SELECT request_id, rank, user_id, movie_id, similarity_score, seed_movie_id
FROM content_picks JOIN routed_requests USING (request_id) WHERE rank <= k
