-- Positional surveillance URLs that carried at least two distinct titles.
SELECT url, count(DISTINCT (source_file, row_pos))::BIGINT AS versions, count(DISTINCT title)::BIGINT AS titles
FROM raw_reports WHERE contains(source, 'CDC') AND contains(url, '#')
GROUP BY url HAVING count(DISTINCT title) >= 2
