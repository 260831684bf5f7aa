-- Weekly (Monday-based) cases and deaths per United States state.
WITH d AS (
  SELECT *, try_strptime(published_date, '%Y-%m-%d')::DATE AS day FROM master_prior
  WHERE country = 'United States' AND regexp_full_match(published_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}'))
SELECT state_province, date_trunc('week', day)::DATE AS week_start, count(*)::BIGINT AS reports,
       coalesce(sum(confirmed_cases), 0)::BIGINT AS total_cases,
       coalesce(sum(confirmed_deaths), 0)::BIGINT AS total_deaths
FROM d WHERE day IS NOT NULL GROUP BY state_province, week_start
