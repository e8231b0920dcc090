-- The titles that each known user likes, and the three genres that most of those movies have.
-- uses: merge_feedback, movie_genres
WITH likes AS (
    SELECT user_id, movie_id FROM merge_feedback WHERE rating >= 4
    UNION
    SELECT user_id, movie_id FROM movie_feedback ANTI JOIN merge_feedback USING (user_id, movie_id)
    WHERE action = 'watched'
), titles AS (
    SELECT user_id, list(DISTINCT title ORDER BY title) AS liked FROM likes JOIN movies USING (movie_id) GROUP BY ALL
), favourites AS (
    SELECT user_id, list(genre ORDER BY liked DESC, genre)[:3] AS preferred
    FROM (SELECT user_id, genre, count(*) AS liked FROM likes JOIN movie_genres USING (movie_id) GROUP BY ALL)
    GROUP BY user_id
)
SELECT user_id, coalesce(liked, []) AS liked_movies, coalesce(preferred, []) AS preferred_genres
FROM (SELECT user_id FROM merge_feedback UNION SELECT user_id FROM valid_feedback)
LEFT JOIN titles USING (user_id) LEFT JOIN favourites USING (user_id)
