WITH charged AS (
    SELECT DISTINCT request_id, client_id, if(service = 'archive', 'archive', 'main') AS pool,
           epoch_us(requested_at) AS micros
    FROM request_log
    WHERE client_id IS NOT NULL)
SELECT request_id, client_id, pool, count(*) OVER last_minute AS calls,
       calls >= if(pool = 'archive', 30, 120) AS throttled,
       if(throttled, 60 - (micros - min(micros) OVER last_minute) / 1e6, 0) AS wait_seconds
FROM charged
WINDOW last_minute AS (
    PARTITION BY client_id, pool ORDER BY micros RANGE BETWEEN 60000000 PRECEDING AND CURRENT ROW)
