SELECT series_id, title, observation_end, last_updated,
       count(DISTINCT last_updated) OVER series AS update_count
FROM {{fetched_series}}
WHERE endpoint = '/series/updates' AND last_updated IS NOT NULL
WINDOW series AS (PARTITION BY series_id)
QUALIFY row_number() OVER (series ORDER BY last_updated DESC, response_id DESC, position DESC) = 1
