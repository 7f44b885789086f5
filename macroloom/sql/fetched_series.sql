/* the entries of the accepted series responses */
(SELECT * FROM (
     SELECT response_id, CAST(place AS INTEGER) AS position, endpoint,
            coalesce(nullif(entry ->> 'id', ''), entry ->> 'series_id') AS series_id,
            entry ->> 'title' AS title,
            entry ->> 'frequency' AS frequency,
            lower(entry ->> 'frequency_short') AS frequency_short,
            entry ->> 'units' AS units,
            lower(entry ->> 'units_short') AS units_short,
            entry ->> 'seasonal_adjustment' AS seasonal_adjustment,
            lower(entry ->> 'seasonal_adjustment_short') AS seasonal_adjustment_short,
            entry ->> 'last_updated' AS update_text,
            {{instant: update_text}} AS last_updated,
            {{day: entry ->> 'observation_start'}} AS observation_start,
            {{day: entry ->> 'observation_end'}} AS observation_end,
            {{day: entry ->> 'realtime_start'}} AS realtime_start,
            {{day: entry ->> 'realtime_end'}} AS realtime_end,
            CAST({{integer: entry -> 'popularity'}} AS INTEGER) AS popularity,
            CAST({{integer: entry -> 'group_popularity'}} AS INTEGER) AS group_popularity,
            entry ->> 'notes' AS notes
     FROM {{responses: series}},
          unnest(json_extract(coalesce({{present: body -> 'seriess'}}, body -> 'series'), '$[*]'))
              WITH ORDINALITY AS listed(entry, place))
 QUALIFY bool_and(
     series_id || title || frequency || units || seasonal_adjustment || update_text IS NOT NULL)
     OVER (PARTITION BY response_id))
