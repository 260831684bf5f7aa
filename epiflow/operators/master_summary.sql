-- Master figures; the published range compares text in code-point order.
SELECT count(*)::BIGINT AS total_rows, count(confirmed_cases)::BIGINT AS rows_with_cases,
       count(confirmed_deaths)::BIGINT AS rows_with_deaths,
       count(DISTINCT nullif(country, ''))::BIGINT AS countries,
       min(nullif(published_date, '') COLLATE "C") AS min_published,
       max(nullif(published_date, '') COLLATE "C") AS max_published
FROM master_prior
