/* each sound request of table asked with its release's rows, numbered from its cursor on */
(SELECT asking.* EXCLUDE (p), release_id, series_id, obs_date, value,
        row_number() OVER (PARTITION BY $1 ORDER BY series_id, obs_date) AS position
 FROM (SELECT *, regexp_extract(p ->> 'next_cursor', '(?s)^(.*),', 1) AS first_series,
              {{day: regexp_extract(p ->> 'next_cursor', ',([^,]*)$', 1)}} AS first_date
       FROM asked
       WHERE {{count_or_absent: limit}} AND {{text_or_absent: next_cursor}}
         AND (first_series IS NULL OR first_date IS NOT NULL)) asking
 JOIN series_catalog ON release_id = {{integer: p -> 'release_id'}}
 JOIN {{current_rows}} USING (series_id)
 WHERE release_id >= 0
   AND (first_series IS NULL OR series_id > first_series
        OR series_id = first_series AND obs_date >= first_date))
