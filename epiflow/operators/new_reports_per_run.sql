-- Per run: rows, distinct non-empty URLs and URLs no earlier run carried.
WITH u AS (SELECT DISTINCT run_ts, url FROM raw_reports WHERE url IS NOT NULL AND url <> ''),
f AS (SELECT url, min(run_ts) AS first_run FROM u GROUP BY url),
r AS (SELECT run_ts, count(*)::BIGINT AS rows FROM raw_reports GROUP BY run_ts)
SELECT r.run_ts, r.rows,
       (SELECT count(*) FROM u WHERE u.run_ts = r.run_ts)::BIGINT AS urls,
       (SELECT count(*) FROM u JOIN f USING (url) WHERE u.run_ts = r.run_ts AND f.first_run = r.run_ts)::BIGINT AS new_urls
FROM r
