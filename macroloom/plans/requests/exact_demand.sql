SELECT CAST(requested_at AS DATE), service, count(DISTINCT request_id),
       count(DISTINCT p ->> 'series_id') FILTER (json_type(p, 'series_id') = 'VARCHAR'),
       count(DISTINCT client_id)
FROM (SELECT *, TRY_CAST(params AS JSON) AS p FROM request_log)
GROUP BY ALL ORDER BY ALL
