-- Exposure and clicks per movie.
-- uses: marked_impressions
SELECT movie_id, title, count(slot) AS impressions, count(DISTINCT user_id) AS users, count(*) FILTER (hit) AS clicked,
       avg(hit::INT) AS ctr, coalesce(count(slot) / nullif(sum(count(slot)) OVER (), 0), 0) AS exposure_share
FROM movies FULL JOIN marked_impressions USING (movie_id) GROUP BY movie_id, title
