-- The failing fields of each submission, and the event logged for a valid one.
SELECT DISTINCT event_id,
       list_filter([CASE WHEN user_id IS NULL THEN 'user_id' END, CASE WHEN movie_title IS NULL THEN 'movie_title' END,
                    CASE WHEN action IS NULL THEN 'action' END, CASE WHEN rating NOT BETWEEN 1 AND 5 THEN 'rating' END],
                   lambda name: name IS NOT NULL) AS invalid_fields,
       invalid_fields = [] AS valid,
       CASE WHEN valid THEN json_object(
           'timestamp', strftime(ts AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f'), 'event_type', 'feedback',
           'user_id', user_id, 'movie_title', movie_title, 'action', action, 'rating', rating)::VARCHAR END AS event
FROM feedback
