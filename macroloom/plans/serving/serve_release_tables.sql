WITH RECURSIVE elements AS (SELECT DISTINCT * FROM release_elements),
asked AS (
    SELECT request_id, {{integer: p -> 'release_id'}} AS release_id,
           {{integer: p -> 'element_id'}} AS asked_id,
               {{day: p ->> 'observation_date'}} AS asked_date,
           {{boolean: p -> 'include_observation_values'}} AS with_values
    FROM {{requests: /release/tables}}
    WHERE release_id >= 0 AND asked_id >= 0 AND {{day_or_absent: observation_date}}
      AND (with_values IS NOT NULL OR (p ->> 'include_observation_values') IS NULL)),
below AS (
    SELECT request_id, release_id, asked_id, asked_id AS element_id, 0 AS depth FROM asked
    UNION ALL
    SELECT request_id, e.release_id, asked_id, e.element_id, depth + 1
    FROM below b JOIN elements e ON e.release_id = b.release_id AND e.parent_id = b.element_id
    WHERE e.element_id <> asked_id),
in_force AS {{current_rows}},
lines AS (
    SELECT request_id, element_id, depth, name, series_id,
           CASE WHEN with_values THEN coalesce(asked_date, newest) END AS obs_date
    FROM below
    JOIN asked USING (request_id)
    JOIN elements USING (element_id)
    LEFT JOIN (SELECT series_id, max(obs_date) AS newest FROM in_force GROUP BY ALL)
        USING (series_id)
    WHERE depth > 0)
SELECT request_id, element_id, depth, name, series_id, value
FROM lines LEFT JOIN in_force USING (series_id, obs_date)
