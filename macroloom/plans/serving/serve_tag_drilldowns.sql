WITH asked AS (
    SELECT *, {{asked_period: requested_at}},
           (p ->> 'sort_order') IS DISTINCT FROM 'asc' AS downward,
           split(p ->> 'tag_names', ';') AS names,
           split(lower(if(endpoint LIKE '/series/%', p ->> 'tag_search_text', p ->> 'search_text')),
                 ' ') AS terms
    FROM {{calls: /(category|release|series/search)/related_tags}}
    WHERE source_table = 'listing_log' AND names IS NOT NULL
      AND {{count_or_absent: category_id}} AND {{count_or_absent: release_id}}
      AND {{text_or_absent: series_search_text}} AND {{text_or_absent: search_text}}
      AND {{text_or_absent: tag_search_text}}),
scope AS (
    SELECT request_id, series_id
    FROM (FROM {{owned_series}} UNION FROM {{title_hits}})
    JOIN asked USING (request_id)
    JOIN {{tag_lists}} USING (series_id)
    WHERE {{passes_tags}})
FROM {{tag_pages: NOT list_contains(names, tag_name)}}
