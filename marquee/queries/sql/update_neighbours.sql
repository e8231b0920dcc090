-- Both neighbour tables of the ratings merged with feedback, next to the ranks before it.
-- uses: merge_feedback, user_similarity, item_similarity
WITH matrix AS (
    SELECT * FROM merge_feedback QUALIFY count(*) OVER (PARTITION BY user_id) >= 3
), units AS (
    SELECT kind, id, other, rating / sqrt(sum(rating * rating) OVER (PARTITION BY kind, id)) AS weight
    FROM (SELECT 'user' AS kind, user_id AS id, movie_id AS other, rating FROM matrix
          UNION ALL SELECT 'item', movie_id, user_id, rating FROM matrix)
), pairs AS (
    SELECT a.kind, a.id, b.id AS neighbour_id, sum(a.weight * b.weight) AS similarity, count(*) AS shared
    FROM units a JOIN units b ON a.kind = b.kind AND a.other = b.other AND a.id <> b.id GROUP BY ALL
), earlier AS (
    SELECT 'user' AS kind, user_id AS id, neighbour_id, rank AS previous_rank FROM user_similarity
    UNION ALL SELECT 'item', movie_id, neighbour_id, rank FROM item_similarity
)
SELECT kind, id,
       row_number() OVER (PARTITION BY kind, id ORDER BY round(similarity, 9) DESC, neighbour_id)::INT AS rank,
       neighbour_id, similarity, shared, previous_rank
FROM pairs LEFT JOIN earlier USING (kind, id, neighbour_id) QUALIFY rank <= 50
