WITH candidates AS (
    SELECT *, {{asked_period: NULL}}
    FROM {{requests: /release/series}}
    JOIN series_catalog ON release_id = {{integer: p -> 'release_id'}}
    WHERE release_id >= 0 AND {{sound_period}} AND {{valid_in_period}})
{{series_pages}}
