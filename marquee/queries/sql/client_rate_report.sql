-- The seconds in which a client exceeded the limit of a zone.
-- uses: access_log_ingest
SELECT client, zone, ts, count(*) AS requests, requests - if(zone = 'api', 10, 1) AS excess
FROM (SELECT *, CASE WHEN regexp_matches(path, '^/(recommendations|feedback|movies)') THEN 'api'
                     WHEN starts_with(path, '/health') THEN 'health' END AS zone FROM access_log_ingest)
WHERE zone IS NOT NULL GROUP BY client, zone, ts HAVING excess > 0
