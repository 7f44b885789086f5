WITH asked AS (
    SELECT *, {{asked_period: requested_at}}, descending AS downward,
           split(p ->> 'tag_names', ';') AS names, {{words: p ->> 'search_text'}} AS terms
    FROM {{requests: /related_tags}}
    WHERE {{text_or_absent: search_text}}),
scope AS (
    SELECT request_id, series_id
    FROM asked JOIN (SELECT *, unnest(tags) AS tag FROM {{tag_lists}}) ON tag = names[1]
    WHERE {{passes_tags}})
FROM {{tag_pages: NOT list_contains(names, tag_name)}}
