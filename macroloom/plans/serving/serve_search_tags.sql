WITH asked AS (
    SELECT *, {{asked_period: NULL}}, descending AS downward,
           split(p ->> 'tag_names', ';') AS names, {{words: p ->> 'tag_search_text'}} AS terms
    FROM {{requests: /series/search/tags}}
    WHERE {{text_or_absent: series_search_text}} AND {{text_or_absent: tag_search_text}}),
scope AS {{title_hits}}
SELECT request_id, tag_name, series_count, position
FROM {{tag_pages: coalesce(list_contains(names, tag_name), true)}}
