/* the catalogue with all fetched series records merged in */
(WITH candidates AS (
     SELECT series_id, title, frequency_short, popularity, observation_end, last_updated,
            response_id, position
     FROM {{fetched_series}}
     UNION ALL
     SELECT series_id, title, lower(frequency_short), popularity, observation_end,
            {{instant: last_updated}}, NULL, NULL
     FROM series_catalog)
 SELECT w.* EXCLUDE (response_id, position), c.release_id,
        CASE WHEN c.series_id IS NULL THEN 'inserted'
             WHEN response_id IS NULL THEN 'kept'
             ELSE 'updated' END AS merge_action
 FROM candidates w LEFT JOIN series_catalog c ON c.series_id = w.series_id
 QUALIFY row_number() OVER (
     PARTITION BY w.series_id
     ORDER BY w.last_updated DESC NULLS LAST, response_id DESC NULLS LAST, position DESC) = 1)
