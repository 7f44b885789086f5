SELECT as_of, series_id, obs_date, {{number: value}} AS value, realtime_start AS vintage_date
FROM (VALUES (DATE '2020-04-15'), (DATE '2023-01-01'), (DATE '2024-11-15')) AS days(as_of)
JOIN observations ON realtime_start <= as_of
QUALIFY row_number() OVER (
            PARTITION BY as_of, series_id, obs_date ORDER BY realtime_start DESC, row_id DESC) = 1
    AND realtime_end >= as_of
