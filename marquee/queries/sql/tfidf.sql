-- Unit-length TF-IDF vectors of the overviews.
-- uses: vocabulary
SELECT movie_id, term, tf * idf / sqrt(sum((tf * idf) ^ 2) OVER (PARTITION BY movie_id)) AS weight
FROM term_counts JOIN vocabulary USING (term)
