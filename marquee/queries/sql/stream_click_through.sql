-- Click-through per hour and strategy.
-- uses: marked_impressions
SELECT to_timestamp(floor(epoch(ts) / 3600) * 3600) AS hour_start, strategy,
       count(*) AS impressions, count(*) FILTER (hit) AS clicked, avg(hit::INT) AS ctr
FROM marked_impressions GROUP BY ALL
