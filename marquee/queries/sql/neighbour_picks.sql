-- All unrated movies that a user's neighbours rated, the best first.
-- uses: user_similarity
WITH scored AS (
    SELECT near.user_id, theirs.movie_id, sum(similarity * rating) / sum(similarity) AS collab_score,
           sum(similarity) AS support
    FROM user_similarity near JOIN current_ratings theirs ON theirs.user_id = neighbour_id
    WHERE near.user_id IN (SELECT user_id FROM current_ratings GROUP BY user_id HAVING count(*) >= 5)
    GROUP BY ALL
)
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY round(collab_score, 9) DESC, round(support, 9) DESC,
           movie_id)::INT AS rank,
       movie_id, collab_score, support
FROM scored SEMI JOIN movies USING (movie_id) ANTI JOIN current_ratings USING (user_id, movie_id)
