WITH annual AS (
    SELECT series_group, region_type, region_name, year(obs_date) AS year,
           avg(value) AS annual_value
    FROM {{regional_entries}}
    GROUP BY ALL),
bases AS (
    SELECT series_group, region_type, region_name, year + 1 AS year, annual_value AS base
        FROM annual)
SELECT series_group, make_date(year, 1, 1) AS year_start, shape_id, annual_value,
       CASE WHEN abs(base) > 1e-9 THEN 100 * (annual_value / base - 1) END AS pct_change
FROM (SELECT DISTINCT series_group, region_type, year FROM annual)
JOIN (SELECT *, name AS region_name FROM region_shapes) USING (region_type)
LEFT JOIN annual USING (series_group, region_type, region_name, year)
LEFT JOIN bases USING (series_group, region_type, region_name, year)
