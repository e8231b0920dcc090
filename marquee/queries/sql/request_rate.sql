-- Calls in five-minute windows that start every minute.
SELECT to_timestamp((floor(epoch(ts) / 60) - back) * 60) AS window_start, count(*) AS requests,
       count(*) / 300 AS requests_per_second
FROM (SELECT ts, unnest(range(5)) AS back FROM api_calls) GROUP BY ALL
