-- Failed recommendation calls per message.
WITH failed AS (
    SELECT DISTINCT line_id, replica,
           regexp_extract(line, '(?s)^❌ Recommendation error for user (-?\d+): (.*)$', ['user', 'message']) AS field
    FROM service_log
)
SELECT field.message, count(*) AS failures, count(DISTINCT TRY_CAST(field.user AS HUGEINT)) AS users,
       count(DISTINCT replica) AS replicas
FROM failed WHERE field.user <> '' GROUP BY ALL
