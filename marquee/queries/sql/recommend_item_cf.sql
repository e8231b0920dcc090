-- The ten movies most like those that each user rated.
-- uses: item_similarity
WITH scored AS (
    SELECT user_id, neighbour_id AS movie_id, sum(similarity * rating) AS score
    FROM (SELECT * FROM current_ratings QUALIFY count(*) OVER (PARTITION BY user_id) >= 5)
    JOIN item_similarity USING (movie_id) GROUP BY user_id, neighbour_id
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, movie_id)::INT AS rank,
       movie_id, score
FROM scored SEMI JOIN movies USING (movie_id) ANTI JOIN current_ratings USING (user_id, movie_id)
QUALIFY rank <= 10
