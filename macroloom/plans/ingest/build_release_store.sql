WITH numbered AS (
    SELECT release_id, series_id, obs_date,
           row_number() OVER (PARTITION BY release_id ORDER BY series_id, obs_date) AS place
    FROM {{current_rows}} JOIN series_catalog USING (series_id)
    WHERE release_id IS NOT NULL)
SELECT release_id, (place - 1) // 20000 AS segment, arg_min(series_id, place) AS series_id,
       arg_min(obs_date, place) AS obs_date, min(place) AS position, count(*) AS row_count
FROM numbered
GROUP BY release_id, segment
