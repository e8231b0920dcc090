-- Exact latency percentiles per day and path.
SELECT (ts AT TIME ZONE 'UTC')::DATE AS day, path, count(*) AS requests, quantile_cont(latency_ms, 0.5) AS p50_ms,
       quantile_cont(latency_ms, 0.95) AS p95_ms, quantile_cont(latency_ms, 0.99) AS p99_ms
FROM api_calls WHERE latency_ms IS NOT NULL GROUP BY ALL
