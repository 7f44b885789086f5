/* the aggregates of a period */
count(value) AS value_count,
{{snapped: avg(value)}} AS avg_value,
{{snapped: sum(value)}} AS sum_value,
arg_max(value, obs_date) FILTER (value IS NOT NULL) AS eop_value
