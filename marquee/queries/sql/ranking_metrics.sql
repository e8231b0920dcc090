-- The quality of each shown list against what its user ever watched or rated highly.
-- uses: shown_lists, top_slots, movie_feedback
WITH tallies AS (
    SELECT list_id, user_id, strategy, count(*) AS relevant, count(slot)::INT AS hits,
           coalesce(sum(1 / log2(slot + 1)), 0) AS gain
    FROM shown_lists
    JOIN (SELECT DISTINCT user_id, movie_id FROM movie_feedback WHERE action = 'watched' OR rating >= 4) USING (user_id)
    LEFT JOIN top_slots USING (list_id, movie_id) GROUP BY ALL
)
SELECT * EXCLUDE (gain), hits / 5 AS precision_at_5, hits / relevant AS recall_at_5,
       gain / list_sum(list_transform(range(least(relevant, 5)), lambda i: 1 / log2(i + 2))) AS ndcg_at_5
FROM tallies
