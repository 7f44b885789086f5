SELECT series_id, list(value ORDER BY obs_date) FROM {{current_rows}}
WHERE series_id IN {{monthly_series}} AND day(obs_date) = 1
  AND obs_date BETWEEN '2021-12-01' AND '2023-12-01'
GROUP BY series_id HAVING count(value) = 25 ORDER BY series_id
