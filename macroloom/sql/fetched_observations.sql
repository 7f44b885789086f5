/* the entries of the accepted observation responses */
(SELECT response_id, position, series_id, fetched_at,
        {{day: entry ->> 'date'}} AS obs_date,
        {{number: entry ->> 'value'}} AS value,
        {{day: entry ->> 'realtime_start'}} AS realtime_start,
        {{day: entry ->> 'realtime_end'}} AS realtime_end
 FROM {{entries: observations}}
 WHERE series_id IS NOT NULL
 QUALIFY bool_and(obs_date IS NOT NULL) OVER (PARTITION BY response_id))
