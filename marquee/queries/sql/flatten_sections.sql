-- The first movies of each sectioned result, with defaults for missing fields.
WITH parts AS (
    SELECT result_id, num_recommendations, unnest(sections) AS part, generate_subscripts(sections, 1) AS section_pos
    FROM sectioned_lists
), items AS (
    SELECT *, unnest(part.movies) AS movie, generate_subscripts(part.movies, 1) AS item_pos FROM parts
)
SELECT result_id, row_number() OVER (PARTITION BY result_id ORDER BY section_pos, item_pos)::INT AS rank,
       coalesce(movie.title, '') AS title, coalesce(movie.vote_average, 0) AS vote_average,
       coalesce(movie.genres, []) AS genres, coalesce(movie.overview, '') AS overview,
       coalesce(movie.recommendation_reason, part.reason, '') AS recommendation_reason,
       coalesce(part.title, '') AS section,
       movie.similarity_score, movie.predicted_rating, movie.collab_score, movie.popularity_score
FROM items QUALIFY rank <= num_recommendations
