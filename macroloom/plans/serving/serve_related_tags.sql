WITH matches AS (
    SELECT request_id, skipped, page_size, descending, series_id,
           split(p ->> 'tag_names', ';') AS wanted, p ->> 'tag_group_id' AS wanted_group
    FROM {{requests: /related_tags}}
    JOIN (SELECT *, unnest(tags) AS tag FROM {{tag_lists}})
        ON tag = split(p ->> 'tag_names', ';')[1]
    WHERE {{sound_sorted_page}} AND {{text_or_absent: tag_group_id}} AND {{passes_tags}}),
counted AS (
    SELECT request_id, skipped, page_size, descending, tag_name,
           count(DISTINCT series_id) AS series_count
    FROM matches JOIN series_tags USING (series_id)
    WHERE NOT list_contains(wanted, tag_name) AND group_id = coalesce(wanted_group, group_id)
    GROUP BY ALL)
SELECT request_id, tag_name, series_count,
       row_number() OVER (PARTITION BY request_id
                          ORDER BY if(descending, -1, 1) * series_count, tag_name) AS position
FROM counted
QUALIFY {{on_page: 1000}}
