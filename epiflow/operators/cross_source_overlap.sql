-- URLs carried by at least two distinct sources, sources sorted by code point.
SELECT url, count(DISTINCT source)::INTEGER AS n_sources,
       list_sort(list(DISTINCT source COLLATE "C")) AS sources
FROM raw_reports WHERE url IS NOT NULL AND url <> '' AND source IS NOT NULL
GROUP BY url HAVING count(DISTINCT source) >= 2
