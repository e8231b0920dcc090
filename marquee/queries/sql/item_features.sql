-- Text, genre and numeric features as one unit-length vector per movie.
-- uses: tfidf, genre_features, numeric_features
WITH blocks AS (
    SELECT movie_id, 'text:' || term AS feature, weight AS raw FROM tfidf
    UNION ALL SELECT movie_id, 'genre:' || genre, weight FROM genre_features
    UNION ALL SELECT movie_id, 'num:vote_average', vote_average_scaled FROM numeric_features
    UNION ALL SELECT movie_id, 'num:quality', quality_scaled FROM numeric_features
    UNION ALL SELECT movie_id, 'num:popularity', popularity_scaled FROM numeric_features
)
SELECT movie_id, feature, raw / sqrt(sum(raw * raw) OVER (PARTITION BY movie_id)) AS weight FROM blocks WHERE raw <> 0
