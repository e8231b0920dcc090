-- For new users: trending movies of their genres, then trending movies of any.
-- uses: unseen_chart, normalize_genres
WITH offers AS (
    SELECT *, list_has_any(genres, preferred_genres) AS preferred,
           preferred AND row_number() OVER (PARTITION BY request_id, preferred ORDER BY place) <= (7 * k + 9) // 10
               AS leads
    FROM unseen_chart JOIN normalize_genres USING (movie_id) WHERE strategy = 'popularity'
)
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY leads DESC, place)::INT AS rank, user_id,
       movie_id,
       CASE WHEN leads THEN 'genre' ELSE 'trending' END AS source, popularity_score
FROM offers QUALIFY rank <= k
