SELECT release_id, list_sort(list(100 * abs(value - previous) / abs(previous)))
FROM (SELECT *, lag(value) OVER (PARTITION BY series_id, obs_date ORDER BY realtime_start)
    AS previous
      FROM {{versions}})
JOIN series_catalog USING (series_id)
WHERE value <> previous AND previous <> 0 AND release_id IS NOT NULL
GROUP BY release_id ORDER BY release_id
