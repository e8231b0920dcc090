-- Each movie's 50 most similar well-rated movies.
-- uses: content_cosines
SELECT movie_id, row_number() OVER (PARTITION BY movie_id ORDER BY round(similarity, 9) DESC, neighbour_id)::INT
           AS rank,
       neighbour_id, similarity
FROM content_cosines WHERE vote_average >= 6 QUALIFY rank <= 50
