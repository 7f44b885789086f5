WITH offences AS (
    SELECT 'main' AS service, parameter, violation FROM {{format_violations}}
    UNION ALL SELECT 'main', parameter, violation FROM {{code_violations}}
    UNION ALL SELECT service, parameter, violation FROM {{maps_archive_violations}}
    UNION ALL
    SELECT service, if(service IN ('main', 'maps', 'archive'), 'params', 'service') AS fault,
           'value'
    FROM (SELECT DISTINCT * FROM request_log)
    WHERE fault = 'service' OR params IS NOT NULL AND {{json_object: params}} IS NULL)
SELECT service, parameter, violation, count(*) AS request_count FROM offences GROUP BY ALL
