-- Click-through per variant, with lift and Welch's t against the control.
-- uses: ab_assign, marked_impressions
WITH variants AS (
    SELECT variant, count(*) AS users, avg(ctr) AS mean_ctr, var_samp(ctr) AS variance
    FROM ab_assign JOIN (SELECT user_id, avg(hit::INT) AS ctr FROM marked_impressions GROUP BY user_id) USING (user_id)
    GROUP BY variant
)
SELECT own.*, 100 * (own.mean_ctr - base.mean_ctr) / nullif(base.mean_ctr, 0) AS lift_pct,
       (own.mean_ctr - base.mean_ctr) / nullif(sqrt(own.variance / own.users + base.variance / base.users), 0)
           AS t_statistic
FROM variants own LEFT JOIN variants base ON base.variant = 'control' AND own.variant <> 'control'
