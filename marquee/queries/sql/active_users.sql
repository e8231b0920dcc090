-- Distinct users on each day with events, and in the week up to it.
-- uses: event_log_ingest
WITH visits AS (SELECT DISTINCT (ts AT TIME ZONE 'UTC')::DATE AS visit, user_id FROM event_log_ingest)
SELECT day, count(*) FILTER (visit = day) AS daily_users, count(DISTINCT user_id) AS weekly_users
FROM (SELECT DISTINCT visit AS day FROM visits) JOIN visits ON visit BETWEEN day - 6 AND day GROUP BY day
