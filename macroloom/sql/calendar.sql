/* every scheduled release date with what was published on it */
(SELECT release_id, release_date, release_name, count(DISTINCT series_id) AS series_count,
        count(obs_date) AS observation_count, count(obs_date) > 0 AS has_data
 FROM (SELECT DISTINCT release_id, unnest(release_dates) AS release_date, name AS release_name
       FROM releases)
 LEFT JOIN (SELECT DISTINCT release_id, o.realtime_start AS release_date, series_id, obs_date
            FROM observations o JOIN series_catalog USING (series_id))
                USING (release_id, release_date)
 WHERE release_date IS NOT NULL
 GROUP BY release_id, release_date, release_name)
