-- All unseen content neighbours of each request's seeds, the best first.
-- uses: seen_movies, content_similarity
WITH likes AS (
    SELECT request_id, movie_id FROM resolve_titles WHERE movie_id IS NOT NULL
), seeds AS (
    SELECT * FROM likes
    UNION
    SELECT request_id, movie_id FROM routed_requests ANTI JOIN likes USING (request_id)
    JOIN current_ratings USING (user_id) WHERE rating >= 4
), closest AS (
    SELECT request_id, neighbour_id AS movie_id, similarity AS similarity_score, seeds.movie_id AS seed_movie_id
    FROM seeds JOIN content_similarity USING (movie_id)
    QUALIFY row_number() OVER (PARTITION BY request_id, neighbour_id ORDER BY round(similarity, 9) DESC,
        seeds.movie_id) = 1
)
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY round(similarity_score, 9) DESC, movie_id)::INT
           AS rank,
       movie_id, similarity_score, seed_movie_id
FROM closest ANTI JOIN seen_movies USING (request_id, movie_id)
