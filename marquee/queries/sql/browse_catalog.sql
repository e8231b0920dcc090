-- The 20 best-rated movies overall and of each genre.
-- uses: movie_genres
WITH pages AS (
    SELECT genre, row_number() OVER (PARTITION BY genre ORDER BY vote_average DESC NULLS LAST, movie_id)::INT AS rank,
           movie_id, title, vote_average, lists.genres, release_date,
           CASE WHEN length(overview) > 200 THEN overview[:200] || '...' ELSE overview END AS overview
    FROM (SELECT movie_id, genre FROM movie_genres UNION SELECT movie_id, '' FROM movies)
    JOIN movies USING (movie_id) JOIN normalize_genres lists USING (movie_id)
    QUALIFY rank <= 20
)
SELECT *, count(*) OVER (PARTITION BY genre)::INT AS total_count FROM pages
