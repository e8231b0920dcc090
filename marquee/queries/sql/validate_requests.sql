-- Each request with its defaults and its failing fields.
SELECT request_id, user_id, coalesce(liked_movies, []) AS liked_movies,
       coalesce(preferred_genres, []) AS preferred_genres,
       coalesce(num_recommendations, 10) AS num_recommendations,
       list_filter([CASE WHEN user_id IS NULL THEN 'user_id' END,
                    CASE WHEN list_count(liked_movies) < len(liked_movies) THEN 'liked_movies' END,
                    CASE WHEN list_count(preferred_genres) < len(preferred_genres) THEN 'preferred_genres' END,
                    CASE WHEN num_recommendations NOT BETWEEN 1 AND 50 THEN 'num_recommendations' END],
                   lambda name: name IS NOT NULL) AS invalid_fields,
       invalid_fields = [] AS valid
FROM rec_requests
