-- Cases and deaths per (country, strain).
SELECT country, strain, count(*)::BIGINT AS reports,
       coalesce(sum(confirmed_cases), 0)::BIGINT AS total_cases,
       coalesce(sum(confirmed_deaths), 0)::BIGINT AS total_deaths
FROM master_prior GROUP BY country, strain
