-- The stored catalog with typed genres and release dates.
-- uses: normalize_genres
SELECT movie_id, title, overview, lists.genres,
       CASE WHEN regexp_full_match(release_date, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(release_date AS DATE) END
           AS release_date,
       vote_average, vote_count, popularity
FROM movies JOIN normalize_genres lists USING (movie_id)
