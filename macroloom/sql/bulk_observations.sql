/* the last fetched entry of every release and observation in the accepted bulk pages */
(WITH series AS (
     SELECT response_id, {{integer: body -> '$.release.release_id'}} AS release_id, position, entry,
            entry ->> 'series_id' AS series_id
     FROM {{responses: bulk}},
          unnest(json_extract(body, '$.series[*]')) WITH ORDINALITY AS listed(entry, position)),
 points AS (
     SELECT release_id, series_id, {{day: point ->> 'date'}} AS obs_date,
            {{number: point ->> 'value'}} AS value, entry ->> 'title' AS title,
            entry ->> 'frequency' AS frequency, entry ->> 'units' AS units,
            {{instant: entry ->> 'last_updated'}} AS last_updated, response_id, position, place
     FROM series,
          unnest(json_extract(entry, '$.observations[*]')) WITH ORDINALITY AS listed(point, place))
 SELECT *
 FROM points
 WHERE response_id NOT IN (SELECT response_id FROM points WHERE obs_date IS NULL)
   AND response_id NOT IN (SELECT response_id FROM series WHERE release_id || series_id IS NULL)
 QUALIFY row_number() OVER (PARTITION BY release_id, series_id, obs_date
                            ORDER BY response_id DESC, position DESC, place DESC) = 1)
