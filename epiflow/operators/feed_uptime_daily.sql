-- Per address and day: fetches (outcome = highest attempt), successes, errors and uptime.
WITH a AS (SELECT DISTINCT run_ts, fetch_seq, attempt, url, status, error FROM responses),
o AS (SELECT run_ts, fetch_seq, arg_max(url, attempt) AS url, arg_max(status, attempt) AS status,
             arg_max(error, attempt) AS error FROM a GROUP BY run_ts, fetch_seq)
SELECT url, run_ts::DATE AS day, count(*)::BIGINT AS fetches,
       count(CASE WHEN status = 200 AND error IS NULL THEN 1 END)::BIGINT AS ok,
       count(error)::BIGINT AS errors,
       count(CASE WHEN status = 200 AND error IS NULL THEN 1 END) / count(*) AS uptime
FROM o GROUP BY url, day
