/* both logs' readable requests to an endpoint, with their parameters as p and their page */
(SELECT *, coalesce({{integer: p -> 'offset'}}, 0) AS skipped,
        nullif({{integer: p -> 'limit'}}, 0) AS page_size,
        (p ->> 'sort_order') IS NOT DISTINCT FROM 'desc' AS descending
 FROM (SELECT DISTINCT source_table, request_id, requested_at, endpoint, {{json_object: given}} AS p
       FROM (SELECT *, coalesce(params, '{}') AS given
             FROM (SELECT *, 'request_log' AS source_table FROM request_log
                   UNION ALL
                   SELECT *, 'listing_log' FROM listing_log))
       WHERE regexp_full_match(endpoint, '$1'))
 WHERE p IS NOT NULL)
