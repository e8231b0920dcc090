-- The ten most popular movies.
-- uses: trending_chart
SELECT place AS rank, movie_id, title, popularity_score FROM trending_chart JOIN movies USING (movie_id)
WHERE place <= 10
