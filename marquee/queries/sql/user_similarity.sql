-- Each user's 50 nearest users.
-- uses: interaction_matrix
WITH units AS (
    SELECT user_id, movie_id, rating / sqrt(sum(rating * rating) OVER (PARTITION BY user_id)) AS weight
    FROM interaction_matrix
), pairs AS (
    SELECT a.user_id, b.user_id AS neighbour_id, sum(a.weight * b.weight) AS similarity, count(*) AS shared_movies
    FROM units a JOIN units b ON a.movie_id = b.movie_id AND a.user_id <> b.user_id GROUP BY ALL
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY round(similarity, 9) DESC, neighbour_id)::INT AS rank,
       neighbour_id, similarity, shared_movies
FROM pairs QUALIFY rank <= 50
