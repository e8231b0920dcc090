-- The movie that each title stands for.
SELECT title, movie_id FROM movies
QUALIFY row_number() OVER (PARTITION BY title ORDER BY vote_count DESC NULLS LAST, movie_id) = 1
