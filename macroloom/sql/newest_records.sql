/* the whole newest record of every listed or fetched series */
(FROM (FROM {{fetched_series}}
       UNION ALL BY NAME
       SELECT * REPLACE ({{instant: last_updated}} AS last_updated) FROM series_catalog)
 QUALIFY row_number() OVER (
     PARTITION BY series_id
     ORDER BY last_updated DESC NULLS LAST, response_id DESC NULLS LAST, position DESC) = 1)
