WITH asked AS (
    SELECT *, CAST(try_strptime(coalesce(p ->> 'start_time', '0:0'), '%H:%M') AS TIME) AS opens,
           CAST(try_strptime(coalesce(p ->> 'end_time', '23:59'), '%H:%M') AS TIME) AS closes,
           {{asked_period: NULL}}
    FROM {{requests: /series/updates}}
    WHERE {{sound_page}} AND {{sound_period}}),
updates AS (SELECT * REPLACE ({{instant: last_updated}} AS last_updated) FROM series_catalog)
SELECT request_id,
       row_number() OVER (PARTITION BY request_id ORDER BY last_updated DESC, series_id)
           AS position,
       series_id, last_updated
FROM asked JOIN updates ON CAST(date_trunc('minute', last_updated) AS TIME) BETWEEN opens AND closes
WHERE {{valid_in_period}}
QUALIFY {{on_page: 1000}}
