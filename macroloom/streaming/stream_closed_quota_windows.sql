FROM {{full_minutes}}
WHERE window_start + INTERVAL 60 SECOND
      <= (SELECT max(requested_at) - INTERVAL 600 SECOND
          FROM request_log
          WHERE client_id IS NOT NULL)
