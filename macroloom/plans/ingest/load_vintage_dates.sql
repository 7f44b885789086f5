SELECT series_id, vintage_date, min(response_id) AS first_response_id
FROM (SELECT *, {{day: entry ->> '$'}} AS vintage_date
      FROM {{entries: vintage_dates}}
      WHERE series_id IS NOT NULL
      QUALIFY bool_and(vintage_date IS NOT NULL) OVER (PARTITION BY response_id))
GROUP BY ALL
