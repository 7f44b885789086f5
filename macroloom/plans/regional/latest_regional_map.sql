SELECT m.series_group, shape_id, m.obs_date, name, series_id, value,
       (value - min(value) OVER one_map) / nullif(max(value) OVER one_map - min(value) OVER one_map,
           0)
           AS shade
FROM (SELECT series_group, region_type, max(obs_date) AS obs_date FROM regional_values
    GROUP BY ALL) m
JOIN (SELECT *, name AS region_name FROM region_shapes) USING (region_type)
LEFT JOIN {{regional_entries}} USING (series_group, region_type, obs_date, region_name)
WINDOW one_map AS (PARTITION BY m.series_group, m.region_type)
