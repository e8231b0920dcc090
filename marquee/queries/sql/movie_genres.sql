-- One row per movie and distinct genre.
-- uses: normalize_genres
SELECT DISTINCT movie_id, unnest(genres) AS genre FROM normalize_genres
