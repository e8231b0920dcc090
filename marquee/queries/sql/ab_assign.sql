-- Each exposed user's bucket and variant.
SELECT DISTINCT user_id, (('0x' || md5('ranker_v2:' || user_id)[:8])::BIGINT % 10000)::INT AS bucket,
       CASE WHEN bucket < 5000 THEN 'control' WHEN bucket < 7500 THEN 'variant_a' ELSE 'variant_b' END AS variant
FROM impressions
