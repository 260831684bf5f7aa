-- Per source: reports, rows with cases, sums and distinct non-empty countries.
SELECT source, count(*)::BIGINT AS reports, count(confirmed_cases)::BIGINT AS with_cases,
       coalesce(sum(confirmed_cases), 0)::BIGINT AS total_cases,
       coalesce(sum(confirmed_deaths), 0)::BIGINT AS total_deaths,
       count(DISTINCT nullif(country, ''))::BIGINT AS countries
FROM master_prior GROUP BY source
