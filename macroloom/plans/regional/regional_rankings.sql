WITH ranked AS (
    SELECT series_group, region_type, obs_date, region_name, value,
           CAST(rank() OVER (cross_section ORDER BY value DESC) AS INTEGER) AS value_rank,
           CAST(count(*) OVER cross_section AS INTEGER) AS region_count,
           dense_rank() OVER (PARTITION BY series_group, region_type ORDER BY obs_date) AS date_no
    FROM {{regional_entries}}
    WHERE value IS NOT NULL
    WINDOW cross_section AS (PARTITION BY series_group, region_type, obs_date))
SELECT r.* EXCLUDE (date_no), former_rank - value_rank AS places_gained
FROM ranked r
LEFT JOIN (SELECT series_group, region_type, region_name, date_no + 1 AS date_no,
                  value_rank AS former_rank
           FROM ranked) USING (series_group, region_type, region_name, date_no)
