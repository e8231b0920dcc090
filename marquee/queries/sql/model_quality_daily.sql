-- Daily list quality against what users watched or rated highly in the next 24 hours.
-- uses: shown_lists, top_slots, movie_feedback
WITH followed AS (
    SELECT DISTINCT list_id, movie_id FROM shown_lists shown JOIN movie_feedback later USING (user_id)
    WHERE (action = 'watched' OR rating >= 4) AND epoch_us(later.ts) - epoch_us(shown.ts) BETWEEN 0 AND 86399999999
), tallies AS (
    SELECT list_id, count(*) AS relevant, count(slot) AS hits, coalesce(sum(1 / log2(slot + 1)), 0) AS gain
    FROM followed LEFT JOIN top_slots USING (list_id, movie_id) GROUP BY list_id
)
SELECT (ts AT TIME ZONE 'UTC')::DATE AS day, count(*) AS lists, count(relevant) AS judged_lists,
       avg(hits / 5) AS precision_at_5, avg(hits / relevant) AS recall_at_5,
       avg(gain / list_sum(list_transform(range(least(relevant, 5)), lambda i: 1 / log2(i + 2)))) AS ndcg_at_5
FROM shown_lists LEFT JOIN tallies USING (list_id) GROUP BY day
