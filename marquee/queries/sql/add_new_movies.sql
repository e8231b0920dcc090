-- Content neighbours among the stored and the newly fetched movies, the latter scaled by the stored ranges.
-- uses: item_features, featurize_new_movies
WITH news AS (
    SELECT * FROM fetched_movies ANTI JOIN movies USING (movie_id)
), votes AS (
    SELECT movie_id, vote_average, vote_count, popularity, false AS is_new FROM movies
    UNION ALL SELECT movie_id, vote_average, vote_count, popularity, true FROM news
), signals AS (
    SELECT movie_id, is_new, unnest(['num:vote_average', 'num:quality', 'num:popularity']) AS feature,
           unnest([vote_average, coalesce(vote_average * ln(greatest(vote_count, 1)), 0), popularity]) AS signal
    FROM votes
), ranges AS (
    SELECT feature, min(signal) AS low, max(signal) AS high FROM signals WHERE NOT is_new GROUP BY ALL
), blocks AS (
    SELECT movie_id, 'text:' || term AS feature, weight AS raw FROM featurize_new_movies
    UNION SELECT movie_id, 'genre:' || unnest(genres), 2 FROM news
    UNION SELECT movie_id, feature, least((signal - low) / (high - low), 1)
          FROM signals JOIN ranges USING (feature) WHERE is_new AND signal > low AND high > low
), vectors AS (
    SELECT * FROM item_features
    UNION ALL SELECT movie_id, feature, raw / sqrt(sum(raw * raw) OVER (PARTITION BY movie_id))
              FROM blocks WHERE feature IS NOT NULL
), pairs AS (
    SELECT a.movie_id, b.movie_id AS neighbour_id, is_new AS new_neighbour, sum(a.weight * b.weight) AS similarity
    FROM vectors a JOIN vectors b ON a.feature = b.feature AND a.movie_id <> b.movie_id
    JOIN votes ON votes.movie_id = b.movie_id AND vote_average >= 6
    GROUP BY ALL HAVING round(similarity, 9) >= 3e-1
)
SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY round(similarity, 9) DESC, neighbour_id)::INT AS rank
FROM pairs QUALIFY rank <= 50
