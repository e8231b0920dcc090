-- The sound events of the printed log, each once.
WITH logged AS (
    SELECT DISTINCT line_id, replica, if(starts_with(line, '📊'), 'recommendation', 'feedback') AS event_type,
           TRY_CAST(substr(line, strpos(line, ': ') + 2) AS JSON) AS body
    FROM service_log WHERE starts_with(line, '📊 Recommendation Event: ') OR starts_with(line, '👍 Feedback Event: ')
)
SELECT line_id, replica, TRY_CAST(body ->> 'timestamp' AS TIMESTAMP) AT TIME ZONE 'UTC' AS ts, event_type,
       TRY_CAST(body ->> 'user_id' AS BIGINT) AS user_id, body ->> 'strategy' AS strategy,
       TRY_CAST(body ->> 'num_recommendations' AS INT) AS num_recommendations,
       TRY_CAST(body ->> 'inference_time_ms' AS DOUBLE) AS inference_time_ms,
       body ->> 'movie_title' AS movie_title, body ->> 'action' AS action,
       TRY_CAST(body ->> 'rating' AS DOUBLE) AS rating
FROM logged
WHERE ts IS NOT NULL AND user_id IS NOT NULL AND json_type(body, 'user_id') IN ('BIGINT', 'UBIGINT')
  AND regexp_full_match(body ->> 'timestamp', '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?')
