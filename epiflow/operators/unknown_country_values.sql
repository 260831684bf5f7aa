-- Stripped, lower-cased raw country values that match no gazetteer alias, with row counts.
WITH v AS (
  SELECT lower(regexp_replace(country, '^[\t\n\x0b\f\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS value
  FROM raw_reports)
SELECT value, count(*)::BIGINT AS rows FROM v
WHERE value IS NOT NULL AND value <> '' AND value NOT IN (SELECT alias FROM gazetteer)
GROUP BY value
