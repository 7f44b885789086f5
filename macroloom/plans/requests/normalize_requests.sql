WITH given AS (
    SELECT *, json_type(value) = 'ARRAY' AS is_list, json_type(value, '$[*]') AS types,
           value ->> '$[*]' AS entries
    FROM {{parameters}}
    WHERE parameter IN ('tag_names', 'exclude_tag_names', 'start_time', 'end_time',
        'realtime_start',
                        'realtime_end', 'observation_start', 'observation_end', 'observation_date',
                        'date', 'start_date', 'vintage_dates')),
tried AS (
    SELECT *, CASE
        WHEN parameter IN ('tag_names', 'exclude_tag_names')
        THEN CASE WHEN is_list AND list_has_all(['VARCHAR'], types)
                  THEN coalesce(array_to_string(entries, ';'), '') END
        WHEN parameter IN ('start_time', 'end_time')
        THEN strftime({{date_time: text}}, '%H:%M')
        WHEN parameter = 'vintage_dates' AND is_list AND list_has_all(['VARCHAR', 'NULL'], types)
        THEN coalesce(array_to_string(
            [coalesce(strftime({{date_time: e}}, '%Y-%m-%d'), e) FOR e IN entries IF e IS NOT NULL],
            ','), '')
        ELSE strftime({{date_time: text}}, '%Y-%m-%d')
    END AS converted
    FROM given)
SELECT request_id, parameter, coalesce(converted, CASE WHEN is_string THEN text END) AS wire_text,
       CASE WHEN converted IS NOT NULL THEN 'converted'
            WHEN is_string THEN 'unchanged'
            ELSE 'unconvertible' END AS outcome
FROM tried
