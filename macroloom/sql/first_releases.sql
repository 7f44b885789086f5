/* every observation as first published */
(SELECT series_id, obs_date, {{number: value}} AS value, realtime_start AS released_on
 FROM observations
 QUALIFY row_number() OVER (
     PARTITION BY series_id, obs_date ORDER BY realtime_start, row_id DESC) = 1)
