-- Multi-hot genre vectors at double weight.
-- uses: movie_genres
SELECT movie_id, genre, (dense_rank() OVER (ORDER BY genre) - 1)::INT AS genre_index, 2::DOUBLE AS weight
FROM movie_genres
