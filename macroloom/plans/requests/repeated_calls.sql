WITH asked AS (
    SELECT request_id, list([parameter, CAST(value AS VARCHAR)] ORDER BY parameter) AS given
    FROM {{parameters}}
    GROUP BY request_id)
SELECT CAST(requested_at AS DATE) AS request_day, service, count(DISTINCT request_id) AS call_count,
       call_count - count(DISTINCT (endpoint, given, client_id)) AS saved_per_client,
       call_count - count(DISTINCT (endpoint, given)) AS saved_shared
FROM request_log LEFT JOIN asked USING (request_id)
WHERE client_id IS NOT NULL AND (params IS NULL OR {{json_object: params}} IS NOT NULL)
GROUP BY request_day, service
