-- Master rows in the default countries with a real ISO date from 2025-12-01 to 2026-02-28.
SELECT source, data_type, url, title, strain, confirmed_cases, confirmed_deaths, country, state_province,
       published_date, collected_at, case_fatality_rate, source_file, cdc_group, cdc_state, cdc_start_date,
       cdc_end_date, cdc_sex, cdc_data_as_of, row_pos
FROM master_prior
WHERE country IN ('Chile', 'Argentina', 'United States')
  AND regexp_full_match(published_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  AND try_strptime(published_date, '%Y-%m-%d')::DATE BETWEEN DATE '2025-12-01' AND DATE '2026-02-28'
