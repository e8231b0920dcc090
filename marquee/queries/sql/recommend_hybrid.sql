-- For users with some history: the blend of both kinds of picks, then trending movies.
-- uses: content_picks, neighbour_picks, unseen_chart
WITH offers AS (
    SELECT request_id, user_id, movie_id, k, place,
           CASE WHEN coalesce(collab_score, similarity_score) IS NOT NULL THEN
               4e-1 * coalesce(collab_score / max(collab_score) OVER (PARTITION BY request_id), 0)
               + 4e-1 * coalesce(similarity_score / max(similarity_score) OVER (PARTITION BY request_id), 0)
               + 2e-1 * popularity_score END AS score
    FROM unseen_chart
    LEFT JOIN (SELECT * FROM neighbour_picks WHERE rank <= 50) USING (user_id, movie_id)
    LEFT JOIN (SELECT * FROM content_picks WHERE rank <= 50) USING (request_id, movie_id)
    WHERE strategy = 'hybrid'
)
SELECT request_id,
       row_number() OVER (PARTITION BY request_id
                          ORDER BY round(score, 9) DESC NULLS LAST, if(score IS NULL, place, movie_id))::INT AS rank,
       user_id, movie_id, if(score IS NULL, 'trending', 'blend') AS source, score
FROM offers QUALIFY rank <= k
