-- Reach and held-out quality of content filtering for nine pairs of thresholds.
-- uses: holdout_split, content_cosines
WITH grid AS (
    SELECT * FROM (VALUES (3e-1), (6e-1), (8e-1)) a(min_similarity), (VALUES (5), (6), (7)) b(min_vote)
), train AS (
    SELECT * FROM holdout_split WHERE split = 'train'
), liked AS (
    SELECT user_id, movie_id, true AS hit FROM holdout_split WHERE split = 'test' AND rating >= 4
), near AS (
    SELECT * FROM grid JOIN content_cosines ON round(similarity, 9) >= min_similarity AND vote_average >= min_vote
    QUALIFY row_number() OVER (PARTITION BY min_similarity, min_vote, movie_id ORDER BY round(similarity, 9) DESC,
        neighbour_id) <= 50
), lists AS (
    SELECT *, row_number() OVER (PARTITION BY min_similarity, min_vote, user_id ORDER BY score DESC, movie_id) AS rank
    FROM (SELECT min_similarity, min_vote, user_id, neighbour_id AS movie_id, max(round(similarity, 9)) AS score
          FROM train JOIN near USING (movie_id) WHERE rating >= 4 GROUP BY ALL)
    ANTI JOIN train USING (user_id, movie_id) QUALIFY rank <= 5
), scores AS (
    SELECT min_similarity, min_vote, user_id, relevant, count(rank) AS listed, count(hit) AS hits,
           coalesce(sum(1 / log2(rank + 1)) FILTER (hit), 0) AS gain
    FROM (SELECT * FROM grid, (SELECT user_id, count(*) AS relevant FROM liked GROUP BY user_id))
    LEFT JOIN lists USING (min_similarity, min_vote, user_id) LEFT JOIN liked USING (user_id, movie_id)
    GROUP BY ALL
)
SELECT min_similarity, min_vote, count(user_id) AS users, count(*) FILTER (listed > 0) AS served_users,
       avg(hits / 5) AS precision_at_5, avg(hits / relevant) AS recall_at_5,
       avg(gain / list_sum(list_transform(range(least(relevant, 5)), lambda i: 1 / log2(i + 2)))) AS ndcg_at_5
FROM grid LEFT JOIN scores USING (min_similarity, min_vote) GROUP BY ALL
