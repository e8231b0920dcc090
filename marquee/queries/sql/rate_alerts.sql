-- The rate-limit violations of each client and zone.
-- uses: client_rate_report
SELECT client, zone, count(*) AS violations, min(ts) AS first_ts, max(ts) AS last_ts, max(requests) AS peak_requests
FROM client_rate_report GROUP BY ALL
