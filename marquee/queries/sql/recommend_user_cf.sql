-- The ten movies that each user's neighbours rate best.
-- uses: neighbour_picks
SELECT * FROM neighbour_picks WHERE rank <= 10
