-- Events and distinct users per hour.
-- uses: event_log_ingest
SELECT to_timestamp(floor(epoch(ts) / 3600) * 3600) AS hour_start, count(*) AS events,
       count(DISTINCT user_id) AS active_users
FROM event_log_ingest GROUP BY ALL
