WITH asked AS (
    SELECT request_id, p ->> 'series_group' AS series_group, p ->> 'region_type' AS region_type,
           p ->> 'season' AS season, p ->> 'units' AS units, lower(p ->> 'frequency') AS frequency,
           coalesce(p ->> 'aggregation_method', 'avg') AS method,
           coalesce(p ->> 'transformation', 'lin') AS transformation,
           {{day: p ->> 'date'}} AS last_date,
           coalesce({{day: p ->> 'start_date'}}, last_date) AS first_date
    FROM {{requests: /regional/data}}
    WHERE frequency IN ('m', 'q', 'sa', 'a') AND {{day_or_absent: start_date}}
      AND {{text_or_absent: series_group}} AND {{text_or_absent: region_type}}
      AND {{text_or_absent: season}} AND {{text_or_absent: units}}),
inputs AS (
    SELECT request_id, region_name, obs_date, {{number: value}} AS value, a.frequency,
           a.frequency AS own_frequency, method, transformation AS units
    FROM asked a JOIN regional_values USING (series_group, region_type, season, units)
    QUALIFY row_number() OVER (PARTITION BY request_id, region_name, obs_date
        ORDER BY row_id DESC) = 1),
kept AS (
    SELECT request_id, region_type, period_date, region_name, value
    FROM {{converted: request_id, region_name}} JOIN asked USING (request_id)
    WHERE period_date BETWEEN first_date AND last_date)
SELECT request_id, period_date, shape_id, value
FROM (SELECT DISTINCT request_id, region_type, period_date FROM kept)
JOIN (SELECT *, name AS region_name FROM region_shapes) USING (region_type)
LEFT JOIN kept USING (request_id, period_date, region_name)
