-- Rate, latency percentiles and error shares per five-minute window and route.
-- uses: access_log_ingest
SELECT to_timestamp(floor(epoch(ts) / 300) * 300) AS window_start,
       coalesce(nullif(regexp_extract(path, '^/(recommendations|feedback|movies|health|metrics)'), ''), 'other')
           AS route,
       count(*) AS requests, count(*) / 300 AS requests_per_second, quantile_cont(latency_ms, 0.5) AS p50_ms,
       quantile_cont(latency_ms, 0.95) AS p95_ms, quantile_cont(latency_ms, 0.99) AS p99_ms,
       100 * avg((status // 100 = 4)::INT) AS client_error_pct, 100 * avg((status // 100 = 5)::INT) AS server_error_pct
FROM access_log_ingest GROUP BY ALL
