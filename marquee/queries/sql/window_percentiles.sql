-- Calls and exact latency percentiles per five-minute window and replica.
SELECT to_timestamp(floor(epoch(ts) / 300) * 300) AS window_start, replica, count(*) AS requests,
       quantile_cont(latency_ms, 0.5) AS p50_ms, quantile_cont(latency_ms, 0.95) AS p95_ms,
       quantile_cont(latency_ms, 0.99) AS p99_ms
FROM api_calls GROUP BY ALL
