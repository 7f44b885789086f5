WITH numbered AS (
    SELECT series_id, obs_date, value, lower(frequency_short) AS frequency,
           row_number() OVER (PARTITION BY series_id ORDER BY obs_date) AS row_no
    FROM {{current_rows}} LEFT JOIN series_catalog USING (series_id))
SELECT r.series_id, r.obs_date, r.value,
       if(r.frequency IN ('m', 'q', 'sa', 'a'), dated.value, counted.value) AS year_ago_value,
       r.value - year_ago_value AS ch1,
       100 * (r.value / nullif(year_ago_value, 0) - 1) AS pc1
FROM numbered r
LEFT JOIN numbered dated
       ON dated.series_id = r.series_id AND dated.obs_date = r.obs_date - INTERVAL 12 MONTH
LEFT JOIN numbered counted
       ON counted.series_id = r.series_id AND counted.row_no = r.row_no - {{per_year: r.frequency}}
