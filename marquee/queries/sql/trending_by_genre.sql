-- The ten most popular movies of each genre.
-- uses: trending_chart, movie_genres
SELECT genre, row_number() OVER (PARTITION BY genre ORDER BY place)::INT AS rank, movie_id, title, popularity_score
FROM movie_genres JOIN trending_chart USING (movie_id) JOIN movies USING (movie_id)
QUALIFY rank <= 10
