WITH asked AS (
    SELECT *, {{asked_period: NULL}}, descending AS downward,
           split(p ->> 'tag_names', ';') AS names, {{words: p ->> 'search_text'}} AS terms
    FROM {{requests: /tags}}
    WHERE {{text_or_absent: search_text}}),
scope AS (SELECT request_id, series_id FROM asked, (SELECT DISTINCT series_id FROM series_tags))
SELECT request_id, position, tag_name, group_id, series_count, popularity, created
FROM {{tag_pages: coalesce(list_contains(names, tag_name), true)}}
