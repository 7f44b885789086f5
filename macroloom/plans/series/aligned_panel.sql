WITH in_force AS {{current_rows}},
chosen AS (
    SELECT category_id, list(series_id ORDER BY popularity DESC NULLS LAST, series_id)[:3] AS ids
    FROM (SELECT DISTINCT * FROM series_categories) JOIN series_catalog USING (series_id)
    WHERE series_id IN (SELECT series_id FROM in_force)
    GROUP BY ALL)
SELECT category_id, obs_date, ids[1] AS series_1, ids[2] AS series_2, ids[3] AS series_3,
       max(value) FILTER (series_id = ids[1]) AS value_1,
       max(value) FILTER (series_id = ids[2]) AS value_2,
       max(value) FILTER (series_id = ids[3]) AS value_3
FROM (SELECT *, unnest(ids) AS series_id FROM chosen) JOIN in_force USING (series_id)
GROUP BY category_id, obs_date, ids
