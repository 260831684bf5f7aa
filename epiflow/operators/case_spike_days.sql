-- Country days with at least 5 cases and more than three times the previous 28 days' daily average.
WITH d AS (
  SELECT country, try_strptime(published_date, '%Y-%m-%d')::DATE AS day, confirmed_cases FROM master_prior
  WHERE country IS NOT NULL AND regexp_full_match(published_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')),
daily AS (SELECT country, day, coalesce(sum(confirmed_cases), 0)::BIGINT AS cases_day
          FROM d WHERE day IS NOT NULL GROUP BY country, day),
b AS (SELECT a.country, a.day, a.cases_day,
             coalesce((SELECT sum(p.cases_day) FROM daily p
                        WHERE p.country = a.country AND p.day BETWEEN a.day - 28 AND a.day - 1), 0) / 28.0 AS baseline
      FROM daily a)
SELECT country, day, cases_day, baseline FROM b WHERE cases_day >= 5 AND cases_day > 3 * baseline
