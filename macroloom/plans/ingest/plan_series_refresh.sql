WITH fetches AS (
    SELECT series_id, max(fetched_at) AS last_fetched, max(realtime_start) AS newest
    FROM (SELECT series_id, fetched_at, realtime_start FROM observations
          UNION ALL
          SELECT series_id, fetched_at, NULL FROM {{fetched_observations}})
    GROUP BY series_id)
SELECT series_id,
       CASE WHEN last_fetched IS NULL THEN 'never_fetched'
            WHEN last_updated IS NULL THEN 'unknown_update'
            WHEN last_updated > last_fetched THEN 'stale' END AS reason,
       last_updated, last_fetched, coalesce(newest, DATE '1776-07-04') AS fetch_from,
       row_number() OVER (ORDER BY popularity DESC NULLS LAST, series_id) AS position,
       (position - 1) // 120 + 1 AS minute_no
FROM {{merged_catalog}} LEFT JOIN fetches USING (series_id)
WHERE reason IS NOT NULL
