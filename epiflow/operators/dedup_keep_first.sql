-- Per (run_ts, url) the row with the smallest row_pos; copies collapse.
SELECT DISTINCT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY run_ts, url ORDER BY row_pos) AS rn FROM (SELECT DISTINCT * FROM raw_reports))
WHERE rn = 1
