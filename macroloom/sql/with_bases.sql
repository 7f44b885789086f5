/* the rows of table $1, which have a frequency, with the values before and a year before each */
(WITH numbered AS (
     SELECT *, row_number() OVER in_order AS row_no, lag(value) OVER in_order AS previous
     FROM $1
     WINDOW in_order AS (PARTITION BY series_id ORDER BY obs_date))
 SELECT r.*, if(r.frequency IN ('m', 'q', 'sa', 'a'), dated.value, counted.value) AS year_ago
 FROM numbered r
 LEFT JOIN numbered dated
        ON dated.series_id = r.series_id AND dated.obs_date = r.obs_date - INTERVAL 12 MONTH
 LEFT JOIN numbered counted
        ON counted.series_id = r.series_id
       AND counted.row_no = r.row_no - {{per_year: r.frequency}})
