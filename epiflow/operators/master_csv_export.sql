-- The master with empty strings as null and without row_pos.
SELECT nullif(source, '') AS source, nullif(data_type, '') AS data_type, nullif(url, '') AS url,
       nullif(title, '') AS title, nullif(strain, '') AS strain, confirmed_cases, confirmed_deaths,
       nullif(country, '') AS country, nullif(state_province, '') AS state_province,
       nullif(published_date, '') AS published_date, nullif(collected_at, '') AS collected_at, case_fatality_rate,
       nullif(source_file, '') AS source_file, nullif(cdc_group, '') AS cdc_group, nullif(cdc_state, '') AS cdc_state,
       nullif(cdc_start_date, '') AS cdc_start_date, nullif(cdc_end_date, '') AS cdc_end_date,
       nullif(cdc_sex, '') AS cdc_sex, nullif(cdc_data_as_of, '') AS cdc_data_as_of
FROM master_prior
