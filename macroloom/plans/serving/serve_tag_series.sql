SELECT request_id, series_id, title,
       row_number() OVER (PARTITION BY request_id
                          ORDER BY if(descending, series_id, NULL) DESC, series_id) AS position,
       count(*) OVER (PARTITION BY request_id) AS match_count
FROM {{requests: /tags/series}}
JOIN (SELECT *, unnest(tags) AS tag FROM {{tag_lists}}) ON tag = split(p ->> 'tag_names', ';')[1]
JOIN series_catalog USING (series_id)
WHERE {{sound_sorted_page}} AND {{passes_tags}}
QUALIFY {{on_page: 1000}}
