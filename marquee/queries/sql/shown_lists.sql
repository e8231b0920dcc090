-- Each shown list with the user, time and strategy of its lowest slot.
SELECT list_id, user_id, ts, coalesce(strategy, 'unknown') AS strategy FROM impressions
QUALIFY row_number() OVER (PARTITION BY list_id ORDER BY slot) = 1
