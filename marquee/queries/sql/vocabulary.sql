-- The 2,000 most frequent terms and their inverse document frequency.
-- uses: term_counts
SELECT term, ln((1 + (SELECT count(*) FROM movies)) / (1 + count(*))) + 1 AS idf
FROM term_counts GROUP BY term ORDER BY sum(tf) DESC, term LIMIT 2000
