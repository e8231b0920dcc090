-- Valid feedback per day and action.
-- uses: valid_feedback
SELECT (ts AT TIME ZONE 'UTC')::DATE AS day, action, count(*) AS events, count(DISTINCT user_id) AS users,
       count(rating) AS ratings, avg(rating) AS mean_rating
FROM valid_feedback GROUP BY ALL
