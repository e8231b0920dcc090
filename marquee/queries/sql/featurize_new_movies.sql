-- TF-IDF vectors of newly fetched movies over the stored catalog's vocabulary.
-- uses: vocabulary, fetched_movies
WITH occurrences AS (
    SELECT movie_id, unnest(regexp_extract_all(lower(overview), '[\p{L}\p{N}_]{2,}')) AS term
    FROM fetched_movies ANTI JOIN movies USING (movie_id)
), weights AS (
    SELECT movie_id, term, sum(idf) AS raw FROM occurrences JOIN vocabulary USING (term) GROUP BY ALL
)
SELECT movie_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY movie_id)) AS weight FROM weights
