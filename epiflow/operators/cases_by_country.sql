-- Outbreak totals per country value (null its own group).
SELECT country, count(*)::BIGINT AS reports,
       coalesce(sum(confirmed_cases), 0)::BIGINT AS total_cases,
       coalesce(sum(confirmed_deaths), 0)::BIGINT AS total_deaths,
       CASE WHEN coalesce(sum(confirmed_cases), 0) <> 0
            THEN printf('%.1f', coalesce(sum(confirmed_deaths), 0) / coalesce(sum(confirmed_cases), 0) * 100)::DOUBLE END
         AS fatality_rate
FROM master_prior GROUP BY country
