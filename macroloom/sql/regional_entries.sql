/* the last listing of every region in every cross-section */
(SELECT series_group, region_type, obs_date, region_name, season, series_id,
        {{number: value}} AS value
 FROM regional_values
 QUALIFY row_number() OVER (
     PARTITION BY series_group, region_type, obs_date, region_name ORDER BY row_id DESC) = 1)
