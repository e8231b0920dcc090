-- Mean list quality per strategy, and its lift over popularity.
-- uses: ranking_metrics
WITH means AS (
    SELECT strategy, count(*) AS lists, count(DISTINCT user_id) AS users,
           avg(precision_at_5) AS precision_at_5, avg(recall_at_5) AS recall_at_5, avg(ndcg_at_5) AS ndcg_at_5
    FROM ranking_metrics GROUP BY strategy
)
SELECT means.*, 100 * (means.precision_at_5 / nullif(base.precision_at_5, 0) - 1) AS precision_lift_pct,
       100 * (means.recall_at_5 / nullif(base.recall_at_5, 0) - 1) AS recall_lift_pct,
       100 * (means.ndcg_at_5 / nullif(base.ndcg_at_5, 0) - 1) AS ndcg_lift_pct
FROM means LEFT JOIN means base ON base.strategy = 'popularity'
