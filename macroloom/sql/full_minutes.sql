/* the sliding minutes in which a client reached its quota */
(SELECT client_id, pool, window_start, count(DISTINCT request_id) AS calls,
        calls - if(pool = 'archive', 30, 120) AS excess
 FROM (SELECT request_id, client_id, if(service = 'archive', 'archive', 'main') AS pool,
              time_bucket(INTERVAL 10 SECOND, requested_at) - to_seconds(unnest(range(0, 60, 10)))
                  AS window_start
       FROM request_log
       WHERE client_id IS NOT NULL)
 GROUP BY client_id, pool, window_start
 HAVING excess >= 0)
