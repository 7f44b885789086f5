WITH offending AS (
    SELECT request_id, list(parameter ORDER BY parameter) AS names
    FROM (SELECT request_id, parameter FROM {{format_violations}}
          UNION SELECT request_id, parameter FROM {{code_violations}}
          UNION SELECT request_id, parameter FROM {{maps_archive_violations}})
    GROUP BY request_id)
SELECT request_id, service, endpoint, len(bad_parameters) = 0 AS accepted, bad_parameters
FROM (SELECT *, CASE WHEN service NOT IN ('main', 'maps', 'archive') THEN ['service']
                     WHEN params IS NOT NULL AND {{json_object: params}} IS NULL THEN ['params']
                     ELSE coalesce(names, []) END AS bad_parameters
      FROM (SELECT DISTINCT * FROM request_log) LEFT JOIN offending USING (request_id))
