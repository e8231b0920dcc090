-- How often each term occurs in each overview.
SELECT movie_id, term, count(*) AS tf
FROM (SELECT movie_id, unnest(regexp_extract_all(lower(overview), '[\p{L}\p{N}_]{2,}')) AS term FROM movies)
GROUP BY ALL
