WITH histories AS (
    SELECT series_id, obs_date, count(*) AS version_count,
           list(value ORDER BY realtime_start) FILTER (value IS NOT NULL) AS numbers
    FROM {{versions}}
    GROUP BY ALL)
SELECT series_id, obs_date, version_count,
       numbers[1] AS preliminary_value,
       numbers[-1] AS final_value,
       numbers[-1] - numbers[1] AS total_revision,
       list_avg(steps) AS mean_abs_revision,
       list_max(steps) AS max_abs_revision
FROM (SELECT *, [abs(numbers[i + 1] - numbers[i]) FOR i IN range(1, len(numbers))] AS steps
      FROM histories)
