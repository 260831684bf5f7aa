-- Strain with the most cases, ignoring null and 'Unknown'; ties alphabetical.
SELECT strain, coalesce(sum(confirmed_cases), 0)::BIGINT AS cases
FROM master_prior WHERE strain IS NOT NULL AND strain <> 'Unknown'
GROUP BY strain ORDER BY cases DESC, strain COLLATE "C" LIMIT 1
