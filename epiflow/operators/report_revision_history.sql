-- Per URL (null one group): versions, runs, first and last run, distinct titles.
SELECT url, count(DISTINCT (source_file, row_pos))::BIGINT AS versions, count(DISTINCT run_ts)::BIGINT AS runs,
       min(run_ts) AS first_run, max(run_ts) AS last_run, count(DISTINCT title)::BIGINT AS titles
FROM raw_reports GROUP BY url
