-- Files whose rows arrived more than once.
WITH r AS (SELECT source_file, count(*)::BIGINT AS rows FROM raw_reports GROUP BY source_file),
d AS (SELECT source_file, count(*)::BIGINT AS distinct_rows FROM (SELECT DISTINCT * FROM raw_reports) GROUP BY source_file)
SELECT r.source_file, r.rows, d.distinct_rows, (r.rows - d.distinct_rows)::BIGINT AS repeated
FROM r JOIN d USING (source_file) WHERE r.rows > d.distinct_rows
