-- Hourly cumulative histograms, and the 95th percentile interpolated within its bucket.
WITH buckets AS (
    SELECT to_timestamp(floor(epoch(ts) / 3600) * 3600) AS hour_start, bound, count(*) AS requests,
           count(*) FILTER (latency_ms <= bound) AS reached
    FROM (SELECT *, unnest([5, 10, 25, 50, 100, 250, 500, 1000, 2500, 5000, 10000]) AS bound FROM api_calls)
    WHERE latency_ms IS NOT NULL GROUP BY ALL
), steps AS (
    SELECT *, lag(bound, 1, 0) OVER hour AS lower_bound, lag(reached, 1, 0) OVER hour AS lower_count
    FROM buckets WINDOW hour AS (PARTITION BY hour_start ORDER BY bound)
)
SELECT hour_start, requests, list(reached ORDER BY bound) AS cumulative_counts,
       coalesce(arg_min(lower_bound + (bound - lower_bound)
                                      * (0.95 * requests - lower_count) / (reached - lower_count), bound)
                FILTER (reached >= 0.95 * requests), 10000) / 1000 AS p95_seconds
FROM steps GROUP BY hour_start, requests
