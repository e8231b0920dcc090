-- Each replica's counter and mean response time after every call.
SELECT call_id, replica, row_number() OVER so_far AS total_requests,
       coalesce(avg(latency_ms) OVER so_far / 1000, 0) AS avg_response_time
FROM api_calls WINDOW so_far AS (PARTITION BY replica ORDER BY ts, call_id)
