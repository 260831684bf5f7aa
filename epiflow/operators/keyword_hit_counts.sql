-- Per keyword: raw rows whose lower-cased title or summary contains it, and their distinct URLs.
WITH k(keyword) AS (VALUES ('hantavirus'), ('hanta'), ('andes virus'), ('andes strain'), ('hcps'), ('hps'),
                           ('hondius'), ('hantaviral'), ('sin nombre'), ('hantaan'), ('seoul virus'))
SELECT k.keyword,
       count(r.source_file)::BIGINT AS rows,
       count(DISTINCT r.url)::BIGINT AS urls
FROM k LEFT JOIN raw_reports r
  ON coalesce(contains(lower(r.title), k.keyword), false) OR coalesce(contains(lower(r.summary), k.keyword), false)
GROUP BY k.keyword
