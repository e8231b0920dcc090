-- The lowest slot of each movie among the first five of a list.
SELECT list_id, movie_id, min(slot) AS slot FROM impressions WHERE slot <= 5 GROUP BY ALL
