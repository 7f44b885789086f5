/* every regional series with the description of its group */
(SELECT series_id, series_group, region_type, latest.title, latest.season, latest.units,
        latest.frequency, min_date, max_date, member_count
 FROM (SELECT series_id, arg_max(series_group, row_id) AS series_group,
              arg_max(region_type, row_id) AS region_type
       FROM regional_values
       WHERE series_id IS NOT NULL
       GROUP BY series_id)
 JOIN (SELECT series_group, region_type,
              arg_max(struct_pack(title, season, units, frequency), row_id) AS latest,
              min(obs_date) AS min_date, max(obs_date) AS max_date,
              count(DISTINCT series_id) AS member_count
       FROM regional_values
       GROUP BY series_group, region_type) USING (series_group, region_type))
