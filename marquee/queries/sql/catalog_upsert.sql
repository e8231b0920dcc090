-- The stored catalog overlaid with the fetched movies.
-- uses: clean_catalog, fetched_movies
SELECT new.* EXCLUDE (fetched_at),
       CASE WHEN old.movie_id IS NULL THEN 'inserted'
            WHEN (new.title, new.overview, new.genres, new.release_date, new.vote_average, new.vote_count,
                new.popularity)
                 IS DISTINCT FROM
                 (old.title, old.overview, old.genres, old.release_date, old.vote_average, old.vote_count,
                     old.popularity)
            THEN 'updated' ELSE 'unchanged' END AS change
FROM fetched_movies new LEFT JOIN clean_catalog old ON old.movie_id = new.movie_id
UNION ALL
SELECT *, 'unchanged' FROM clean_catalog ANTI JOIN fetched_movies USING (movie_id)
