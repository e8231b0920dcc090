-- The movie behind each liked title of a valid request.
-- uses: validate_requests, movie_titles
SELECT request_id, position, user_id, title, movie_id
FROM (SELECT request_id, generate_subscripts(liked_movies, 1)::INT AS position, user_id, unnest(liked_movies) AS title
      FROM validate_requests WHERE valid)
LEFT JOIN movie_titles USING (title)
