-- Rate, failure share and latency per five-minute window and path.
SELECT to_timestamp(floor(epoch(ts) / 300) * 300) AS window_start, path, count(*) AS requests,
       count(*) / 300 AS requests_per_second, 100 * count(*) FILTER (status >= 400 OR status IS NULL) / count(*)
           AS failed_pct,
       avg(latency_ms) AS mean_latency_ms, max(latency_ms) AS max_latency_ms
FROM api_calls GROUP BY ALL
