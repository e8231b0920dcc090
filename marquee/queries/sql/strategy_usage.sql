-- Logged responses per day and strategy.
-- uses: event_log_ingest
WITH used AS (
    SELECT (ts AT TIME ZONE 'UTC')::DATE AS day, coalesce(strategy, 'unknown') AS strategy, count(*) AS responses,
           avg(num_recommendations) AS mean_recommendations, avg(inference_time_ms) AS mean_inference_ms
    FROM event_log_ingest WHERE event_type = 'recommendation' GROUP BY ALL
)
SELECT day, strategy, responses, responses / sum(responses) OVER (PARTITION BY day) AS share,
       mean_recommendations, mean_inference_ms
FROM used
