-- Each impression once, and whether a click is credited to it.
-- uses: movie_feedback
WITH credited AS (
    SELECT DISTINCT list_id, slot, true AS clicked FROM movie_feedback click
           JOIN impressions shown USING (user_id, movie_id)
    WHERE action = 'clicked' AND epoch_us(click.ts) - epoch_us(shown.ts) BETWEEN 0 AND 86399999999
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY shown.ts DESC, list_id DESC, slot) = 1
)
SELECT DISTINCT list_id, slot, ts, user_id, movie_id, coalesce(strategy, 'unknown') AS strategy,
       coalesce(clicked, false) AS hit
FROM impressions LEFT JOIN credited USING (list_id, slot)
