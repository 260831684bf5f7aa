-- Per collection day: files, files landed over an hour late, largest delay in hours.
WITH f AS (SELECT source_file, min(run_ts) AS run_ts, max(landed_at) AS landed_at FROM raw_reports GROUP BY source_file),
g AS (SELECT run_ts::DATE AS day, (epoch_us(landed_at) - epoch_us(run_ts)) / 3600e6 AS delay FROM f)
SELECT day, count(*)::BIGINT AS files, count(CASE WHEN delay > 1 THEN 1 END)::BIGINT AS late_files,
       max(delay) AS max_delay_hours
FROM g GROUP BY day
