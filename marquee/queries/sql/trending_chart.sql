-- The whole catalog in trending order.
-- uses: popularity_score
SELECT *, row_number() OVER (ORDER BY round(popularity_score, 9) DESC, movie_id)::INT AS place FROM popularity_score
