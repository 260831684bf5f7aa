-- Daily and trailing seven-day cases per country.
WITH d AS (
  SELECT country, try_strptime(published_date, '%Y-%m-%d')::DATE AS day, confirmed_cases FROM master_prior
  WHERE regexp_full_match(published_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')),
daily AS (SELECT country, day, coalesce(sum(confirmed_cases), 0)::BIGINT AS cases_day
          FROM d WHERE day IS NOT NULL GROUP BY country, day)
SELECT a.country, a.day, a.cases_day,
       (SELECT sum(b.cases_day) FROM daily b
         WHERE b.country IS NOT DISTINCT FROM a.country AND b.day BETWEEN a.day - 6 AND a.day)::BIGINT AS cases_7d
FROM daily a
