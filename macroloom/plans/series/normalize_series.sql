WITH raw AS (
    SELECT 'observations' AS source_table, series_id, obs_date, value, row_id FROM observations
    UNION
    SELECT 'regional_values', series_id, obs_date, value, row_id FROM regional_values)
SELECT source_table, series_id, obs_date, {{number: value}} AS value,
       count(*) OVER same_key - 1 AS replaced_count
FROM raw
WHERE series_id IS NOT NULL
WINDOW same_key AS (PARTITION BY source_table, series_id, obs_date)
QUALIFY row_id = max(row_id) OVER same_key
