WITH asked AS (
    SELECT *, {{asked_period: requested_at}},
           (p ->> 'sort_order') IS DISTINCT FROM 'asc' AS downward,
           split(p ->> 'tag_names', ';') AS names, split(lower(p ->> 'search_text'), ' ') AS terms
    FROM {{calls: (/category|/release|/series)?/tags}}
    WHERE source_table = 'listing_log'
      AND {{count_or_absent: category_id}} AND {{count_or_absent: release_id}}
      AND {{text_or_absent: series_id}} AND {{text_or_absent: search_text}}),
scope AS (
    FROM {{owned_series}}
    UNION
    SELECT request_id, p ->> 'series_id' FROM asked WHERE endpoint = '/series/tags'
    UNION
    SELECT request_id, series_id
    FROM asked, (SELECT DISTINCT series_id FROM series_tags)
    WHERE endpoint = '/tags')
FROM {{tag_pages: coalesce(list_contains(names, tag_name), true)}}
