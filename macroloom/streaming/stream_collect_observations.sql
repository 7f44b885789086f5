SELECT series_id, obs_date, value, response_id, fetched_at,
       min(fetched_at) OVER observation AS first_fetched_at
FROM {{fetched_observations}}
WINDOW observation AS (PARTITION BY series_id, obs_date)
QUALIFY row_number() OVER (observation ORDER BY response_id DESC, position DESC) = 1
