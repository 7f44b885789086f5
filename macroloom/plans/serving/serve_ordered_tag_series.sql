WITH candidates AS (
    SELECT *, {{asked_period: requested_at}}
    FROM {{requests: /tags/series}}
    JOIN (SELECT DISTINCT series_id, tag_name FROM series_tags)
        ON tag_name = split(p ->> 'tag_names', ';')[1]
    JOIN series_catalog USING (series_id)
    WHERE {{sound_period}} AND {{valid_in_period}})
{{series_pages}}
