-- Per url the row with the greatest (source_file, row_pos); copies collapse.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY source_file COLLATE "C" DESC, row_pos DESC) AS rn
  FROM (SELECT DISTINCT * FROM raw_reports))
WHERE rn = 1
