-- Each user's latest valid rating of each movie.
SELECT user_id, movie_id, rating, ts FROM ratings WHERE rating BETWEEN 1 AND 5
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, rating DESC) = 1
