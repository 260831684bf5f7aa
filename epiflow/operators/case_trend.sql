-- Outbreak totals per publication day, for rows with a real yyyy-MM-dd date.
WITH d AS (
  SELECT *, try_strptime(published_date, '%Y-%m-%d')::DATE AS day FROM master_prior
  WHERE regexp_full_match(published_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}'))
SELECT day, count(*)::BIGINT AS reports,
       coalesce(sum(confirmed_cases), 0)::BIGINT AS total_cases,
       coalesce(sum(confirmed_deaths), 0)::BIGINT AS total_deaths,
       CASE WHEN coalesce(sum(confirmed_cases), 0) <> 0
            THEN printf('%.1f', coalesce(sum(confirmed_deaths), 0) / coalesce(sum(confirmed_cases), 0) * 100)::DOUBLE END
         AS fatality_rate
FROM d WHERE day IS NOT NULL GROUP BY day
