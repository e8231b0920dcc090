-- Journeys from a first click to a watch and then a rating, by the day on which they start.
-- uses: valid_feedback
WITH journeys AS (
    SELECT min(ts) FILTER (action = 'clicked') AS start, list(ts) FILTER (action = 'watched') AS watches,
           max(ts) FILTER (action = 'rated') AS last_rating
    FROM valid_feedback GROUP BY user_id, movie_title HAVING start IS NOT NULL
)
SELECT (start AT TIME ZONE 'UTC')::DATE AS day, count(*) AS clicked, count(watch) AS watched,
       count(*) FILTER (last_rating >= watch) AS rated, watched / clicked AS watch_rate,
       rated / nullif(watched, 0) AS rating_rate
FROM (SELECT *, list_min(list_filter(watches, lambda time: time >= start)) AS watch FROM journeys) GROUP BY day
