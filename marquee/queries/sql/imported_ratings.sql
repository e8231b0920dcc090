-- The stored ratings merged with the sound lines of the external files.
-- uses: current_ratings
WITH fields AS (
    SELECT regexp_extract(line, '^ *(\d+) *, *(\d+) *, *(\d+(?:\.\d+)?) *, *(\d{1,10}) *\r?$',
                          ['user', 'movie', 'rating', 'seconds']) AS field
    FROM external_ratings
), merged AS (
    SELECT *, 'stored' AS source FROM current_ratings
    UNION ALL
    SELECT TRY_CAST(field.user AS BIGINT), TRY_CAST(field.movie AS BIGINT), TRY_CAST(field.rating AS DOUBLE),
           to_timestamp(TRY_CAST(field.seconds AS BIGINT)), 'external'
    FROM fields
)
SELECT * FROM merged WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating BETWEEN 1 AND 5
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, rating DESC, source DESC) = 1
