-- Per source: how many master rows carry each key field.
SELECT source, count(*)::BIGINT AS rows, count(confirmed_cases)::BIGINT AS with_cases,
       count(confirmed_deaths)::BIGINT AS with_deaths, count(nullif(country, ''))::BIGINT AS with_country,
       count(CASE WHEN regexp_full_match(published_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   AND try_strptime(published_date, '%Y-%m-%d') IS NOT NULL THEN 1 END)::BIGINT AS with_iso_date
FROM master_prior GROUP BY source
