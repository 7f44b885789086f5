WITH asked AS (
    SELECT request_id, series_group, region_type,
           coalesce({{day: p ->> 'date'}}, max_date) AS obs_date
    FROM {{requests: /series/data}} JOIN {{group_directory}} ON series_id = (p ->> 'series_id')
    WHERE {{text_or_absent: series_id}} AND {{day_or_absent: date}})
SELECT request_id, shape_id, series_group, obs_date, value, series_id AS region_series_id
FROM asked
SEMI JOIN regional_values USING (series_group, region_type, obs_date)
JOIN (SELECT *, name AS region_name FROM region_shapes) USING (region_type)
LEFT JOIN {{regional_entries}} USING (series_group, region_type, obs_date, region_name)
