-- First ISO publication day per country, its row count and smallest URL.
WITH d AS (
  SELECT country, url, try_strptime(published_date, '%Y-%m-%d')::DATE AS day FROM master_prior
  WHERE country IS NOT NULL AND country <> '' AND regexp_full_match(published_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')),
f AS (SELECT country, min(day) AS first_day FROM d WHERE day IS NOT NULL GROUP BY country)
SELECT f.country, f.first_day, count(*)::BIGINT AS reports_that_day, min(d.url COLLATE "C") AS first_url
FROM f JOIN d ON d.country = f.country AND d.day = f.first_day
GROUP BY f.country, f.first_day
