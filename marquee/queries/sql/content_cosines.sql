-- The cosine of every two movies that are similar enough, with the vote of the second.
-- uses: item_features
SELECT a.movie_id, b.movie_id AS neighbour_id, movies.vote_average, sum(a.weight * b.weight) AS similarity
FROM item_features a JOIN item_features b ON a.feature = b.feature AND a.movie_id <> b.movie_id
JOIN movies ON movies.movie_id = b.movie_id
GROUP BY ALL HAVING round(similarity, 9) >= 3e-1
