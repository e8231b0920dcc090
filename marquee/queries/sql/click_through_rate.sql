-- Click-through per strategy and slot.
-- uses: marked_impressions
SELECT strategy, slot, count(*) AS impressions, count(*) FILTER (hit) AS clicked, avg(hit::INT) AS ctr
FROM marked_impressions GROUP BY ALL
