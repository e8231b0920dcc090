-- The quality score, and the numeric signals scaled to the range 0 to 1.
WITH signals AS (
    SELECT *, coalesce(vote_average * ln(greatest(vote_count, 1)), 0) AS quality FROM movies
)
SELECT movie_id, quality AS quality_score,
       coalesce((vote_average - min(vote_average) OVER ())
                / nullif(max(vote_average) OVER () - min(vote_average) OVER (), 0), 0) AS vote_average_scaled,
       coalesce((vote_count - min(vote_count) OVER ())
                / nullif(max(vote_count) OVER () - min(vote_count) OVER (), 0), 0) AS vote_count_scaled,
       coalesce((popularity - min(popularity) OVER ())
                / nullif(max(popularity) OVER () - min(popularity) OVER (), 0), 0) AS popularity_scaled,
       coalesce((quality - min(quality) OVER ())
                / nullif(max(quality) OVER () - min(quality) OVER (), 0), 0) AS quality_scaled
FROM signals
