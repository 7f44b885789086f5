WITH asked AS (
    SELECT request_id, skipped, page_size, descending, p ->> 'series_id' AS series_id,
           {{day: p ->> 'observation_start'}} AS first_date,
           {{day: p ->> 'observation_end'}} AS last_date,
           p ->> 'frequency' AS frequency, coalesce(p ->> 'aggregation_method', 'avg') AS method,
           coalesce(p ->> 'units', 'lin') AS units
    FROM {{requests: /series/observations}}
    WHERE coalesce(p ->> 'realtime_start', p ->> 'realtime_end', p ->> 'vintage_dates',
                   p ->> 'output_type') IS NULL
      AND {{text_or_absent: series_id}} AND {{sound_sorted_page}}
      AND {{day_or_absent: observation_start}} AND {{day_or_absent: observation_end}}
      AND coalesce(frequency, 'd') IN ('d', 'w', 'bw', 'm', 'q', 'sa', 'a', 'wef', 'weth', 'wew',
                                       'wetu', 'wem', 'wesu', 'wesa', 'bwew', 'bwem')),
inputs AS (
    SELECT a.*, obs_date, value, lower(frequency_short) AS own_frequency
    FROM asked a JOIN {{current_rows}} USING (series_id) LEFT JOIN series_catalog USING (series_id)
    WHERE obs_date <= coalesce(last_date, obs_date))
SELECT request_id, period_date AS obs_date, series_id,
       row_number() OVER (PARTITION BY request_id
                          ORDER BY if(descending, -1, 1) * epoch(period_date)) AS position,
       value
FROM {{converted: request_id}} JOIN asked USING (request_id)
WHERE period_date >= coalesce(first_date, period_date)
QUALIFY {{on_page: 100000}}
