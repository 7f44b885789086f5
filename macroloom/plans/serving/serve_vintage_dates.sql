SELECT request_id,
       row_number() OVER (PARTITION BY request_id
                          ORDER BY if(descending, -1, 1) * epoch(vintage_date)) AS position,
       series_id, vintage_date
FROM {{requests: /series/vintagedates}}
JOIN (SELECT DISTINCT series_id, realtime_start AS vintage_date FROM observations)
  ON series_id = (p ->> 'series_id')
WHERE {{text_or_absent: series_id}} AND {{sound_sorted_page}}
  AND {{day_or_absent: realtime_start}} AND {{day_or_absent: realtime_end}}
  AND vintage_date BETWEEN coalesce({{day: p ->> 'realtime_start'}}, vintage_date)
                       AND coalesce({{day: p ->> 'realtime_end'}}, vintage_date)
QUALIFY {{on_page: 10000}}
