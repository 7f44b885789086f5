WITH fetched AS (
    FROM (SELECT series_id, obs_date, value, response_id, position, 0 AS place
          FROM {{fetched_observations}}
          UNION ALL
          SELECT series_id, obs_date, value, response_id, position, place
          FROM {{bulk_observations}})
    QUALIFY row_number() OVER (PARTITION BY series_id, obs_date
                               ORDER BY response_id DESC, position DESC, place DESC) = 1),
winners AS (
    SELECT series_id, obs_date, if(response_id IS NULL, s.value, f.value) AS value, response_id,
           CASE WHEN response_id IS NULL THEN 'kept'
                WHEN s.realtime_start IS NULL THEN 'new'
                WHEN s.value IS NOT DISTINCT FROM f.value THEN 'confirmed'
                ELSE 'revised' END AS change_kind
    FROM {{current_rows}} s FULL JOIN fetched f USING (series_id, obs_date)),
described AS (
    SELECT winners.*, frequency_short AS frequency
    FROM winners LEFT JOIN {{merged_catalog}} USING (series_id))
SELECT series_id, obs_date, value, response_id, change_kind, frequency AS frequency_short,
       {{finite: 100 * (value / nullif(previous, 0) - 1)}} AS pch,
       {{finite: 100 * (value / nullif(year_ago, 0) - 1)}} AS pc1
FROM {{with_bases: described}}
