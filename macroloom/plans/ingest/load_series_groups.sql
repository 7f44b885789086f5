SELECT response_id, CAST(place AS INTEGER) AS position, series_id,
       entry ->> 'series_group' AS series_group, entry ->> 'title' AS title,
       entry ->> 'region_type' AS region_type, entry ->> 'season' AS season,
       entry ->> 'units' AS units, entry ->> 'frequency' AS frequency,
       {{day: entry ->> 'min_date'}} AS min_date, {{day: entry ->> 'max_date'}} AS max_date
FROM (SELECT *, body -> 'series_group' AS given FROM {{responses: series_group}}),
     unnest(if(json_type(given) = 'OBJECT', [given], json_extract(given, '$[*]')))
         WITH ORDINALITY AS listed(entry, place)
QUALIFY bool_and(series_group || title || region_type || season || units || frequency
                 || (entry ->> 'min_date') || (entry ->> 'max_date') IS NOT NULL)
    OVER (PARTITION BY response_id)
