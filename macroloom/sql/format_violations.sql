/* ill-formed parameters of the main service */
(SELECT request_id, parameter, if(right_type, 'value', 'type') AS violation
 FROM (SELECT *,
              CASE WHEN parameter IN ('category_id', 'release_id', 'limit', 'offset', 'page')
                   THEN [is_integer, text NOT LIKE '-%']
                   WHEN parameter = 'include_releases_dates_with_no_data'
                   THEN [json_type(value) = 'BOOLEAN', true]
                   WHEN parameter = 'tag_group_id'
                   THEN [is_string OR is_integer, is_string OR text NOT LIKE '-%']
                   WHEN parameter IN ('search_text', 'tag_search_text', 'api_key')
                   THEN [is_string, true]
                   WHEN parameter = 'filter_value'
                   THEN [is_string, text <> '']
                   WHEN parameter IN ('realtime_start', 'realtime_end')
                   THEN [is_string, {{day: text}} IS NOT NULL]
                   WHEN parameter = 'vintage_dates'
                   THEN [is_string, list_bool_and([{{day: d}} IS NOT NULL FOR d IN split(text,
                       ',')])]
                   WHEN parameter IN ('start_time', 'end_time')
                   THEN [is_string, regexp_full_match(text, '([01]?\d|2[0-3]):[0-5]?\d')]
                   WHEN parameter = 'series_id'
                   THEN [is_string, regexp_full_match(text, '[\pL\pN]+')]
                   WHEN parameter IN ('tag_names', 'exclude_tag_names')
                   THEN [is_string, regexp_full_match(text, '[\pL\pN]+(;[\pL\pN]+)*')]
              END AS checks,
              checks[1] AS right_type
       FROM {{parameters}}
       WHERE service = 'main')
 WHERE NOT list_bool_and(checks))
