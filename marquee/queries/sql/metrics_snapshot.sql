-- The metrics document over all calls.
SELECT count(*) AS total_requests, count(*) FILTER (status < 400) AS successful_requests,
       total_requests - successful_requests AS failed_requests,
       coalesce(avg(latency_ms) / 1000, 0) AS avg_response_time,
       coalesce(histogram(coalesce(strategy, 'unknown')) FILTER (path = '/recommendations' AND status = 200), MAP {})
           ::MAP(VARCHAR, BIGINT) AS strategies_used
FROM api_calls
