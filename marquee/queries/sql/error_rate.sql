-- Error shares per hour and replica.
SELECT to_timestamp(floor(epoch(ts) / 3600) * 3600) AS hour_start, replica, count(*) AS requests,
       100 * count(*) FILTER (status BETWEEN 400 AND 499) / count(*) AS client_error_pct,
       100 * count(*) FILTER (status BETWEEN 500 AND 599) / count(*) AS server_error_pct,
       100 * count(*) FILTER (status IS NULL) / count(*) AS exception_pct
FROM api_calls GROUP BY ALL
