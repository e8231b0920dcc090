-- The well-formed lines of the access log, typed.
WITH fields AS (
    SELECT line_id, unnest(regexp_extract(
        line,
        '^([^ ]+) - (.*?) \[(\d\d/[A-Z][a-z][a-z]/\d{4}:\d\d:\d\d:\d\d [+-]\d{4})\] "([^"]*)" (\d{3}) (\d+) '
        || '"([^"]*)" "([^"]*)" "([^"]*)" rt=(\d+(?:\.\d+)?) uct="([^"]*)" uht="([^"]*)" urt="([^"]*)"$',
        ['client', 'login', 'time', 'request', 'status', 'bytes', 'referer', 'agent', 'forwarded', 'rt', 'uct', 'uht',
            'urt']))
    FROM access_log
), parts AS (
    SELECT *, CASE WHEN regexp_full_match(request, '[^ ]+ [^ ]+ [^ ]+') THEN split(request, ' ') END AS part FROM fields
)
SELECT line_id, try_strptime(time, '%d/%b/%Y:%H:%M:%S %z') AS ts, client, nullif(login, '-') AS remote_user,
       part[1] AS method, split(part[2], '?')[1] AS path,
       CASE WHEN contains(part[2], '?') THEN substr(part[2], strpos(part[2], '?') + 1) END AS query,
       TRY_CAST(status AS INT) AS status, TRY_CAST(bytes AS BIGINT) AS bytes, nullif(referer, '-') AS referer,
       nullif(agent, '-') AS user_agent, nullif(forwarded, '-') AS forwarded_for,
       TRY_CAST(rt AS DOUBLE) * 1000 AS latency_ms,
       list_sum(TRY_CAST(split(uct, ',') AS DOUBLE[])) * 1000 AS connect_ms,
       list_sum(TRY_CAST(split(uht, ',') AS DOUBLE[])) * 1000 AS header_ms,
       list_sum(TRY_CAST(split(urt, ',') AS DOUBLE[])) * 1000 AS upstream_ms
FROM parts WHERE ts IS NOT NULL
