-- The latest fifth of each user's ratings is held out.
-- uses: current_ratings
SELECT *, CASE WHEN row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, movie_id)
                    <= count(*) OVER (PARTITION BY user_id) // 5
               THEN 'test' ELSE 'train' END AS split
FROM current_ratings
