-- Headline cards: totals, pooled rate and primary strain.
WITH t AS (
  SELECT coalesce(sum(confirmed_cases), 0)::BIGINT AS total_cases,
         coalesce(sum(confirmed_deaths), 0)::BIGINT AS total_deaths FROM master_prior),
s AS (
  SELECT strain FROM master_prior WHERE strain IS NOT NULL AND strain <> 'Unknown'
  GROUP BY strain ORDER BY coalesce(sum(confirmed_cases), 0) DESC, strain COLLATE "C" LIMIT 1)
SELECT total_cases, total_deaths,
       CASE WHEN total_cases <> 0 THEN printf('%.1f', total_deaths / total_cases * 100)::DOUBLE END AS fatality_rate,
       (SELECT strain FROM s) AS primary_strain
FROM t
