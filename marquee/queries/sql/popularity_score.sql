-- Each movie's popularity.
-- uses: numeric_features
SELECT movie_id, 4e-1 * popularity_scaled + 3e-1 * vote_average_scaled + 3e-1 * vote_count_scaled AS popularity_score
FROM numeric_features
