-- The shown lists without what their user has rated or liked.
-- uses: current_ratings, resolve_titles
SELECT list_id, slot, user_id, movie_id, row_number() OVER (PARTITION BY list_id ORDER BY slot)::INT AS rank
FROM (SELECT DISTINCT * FROM impressions)
ANTI JOIN current_ratings USING (user_id, movie_id) ANTI JOIN resolve_titles USING (user_id, movie_id)
