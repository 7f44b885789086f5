WITH asked AS (
    SELECT source_table, request_id, skipped, page_size, endpoint = '/release/dates' AS of_one,
           {{integer: p -> 'release_id'}} AS asked_id,
           coalesce({{day: p ->> 'realtime_start'}},
                    if(of_one, DATE '1776-07-04', make_date(year(requested_at), 1, 1)))
               AS first_day,
           coalesce({{day: p ->> 'realtime_end'}}, DATE '9999-12-31') AS last_day,
           coalesce((p ->> 'sort_order') = 'desc', NOT of_one) AS downward,
           coalesce(p ->> 'order_by', 'release_date') AS order_by,
           {{boolean: p -> 'include_releases_dates_with_no_data'}} AS without_data
    FROM {{calls: /releases?/dates}}
    WHERE {{sound_sorted_page}} AND {{sound_period}} AND {{count_or_absent: release_id}}
      AND ((p ->> 'include_releases_dates_with_no_data') IS NULL OR without_data IS NOT NULL)
      AND order_by IN (
          'release_date', 'release_id', 'release_name', 'realtime_start', 'realtime_end')),
found AS (
    SELECT *, CASE order_by
                  WHEN 'release_date' THEN CAST(release_date AS VARCHAR)
                  WHEN 'release_name' THEN release_name
                  WHEN 'realtime_start' THEN CAST(realtime_start AS VARCHAR)
                  WHEN 'realtime_end' THEN CAST(realtime_end AS VARCHAR)
                  ELSE CAST(release_id + 50000000000000000000 AS VARCHAR)
              END AS sort_value
    FROM (FROM {{calendar}} JOIN releases USING (release_id))
    JOIN asked ON release_date BETWEEN first_day AND last_day
    WHERE (NOT of_one OR release_id = asked_id) AND (has_data OR without_data))
SELECT source_table, request_id, release_id, release_date, release_name, has_data,
       row_number() OVER (
           PARTITION BY source_table, request_id
           ORDER BY if(downward, NULL, sort_value) NULLS LAST,
                    if(downward, sort_value, NULL) DESC NULLS LAST, release_id, release_date)
           AS position,
       count(*) OVER (PARTITION BY source_table, request_id) AS match_count
FROM found
QUALIFY {{on_page: if(of_one, 10000, 1000)}}
