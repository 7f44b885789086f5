WITH based AS (
    SELECT series_id, obs_date, value AS v,
           lag(value) OVER (PARTITION BY series_id ORDER BY obs_date) AS p,
           {{per_year: lower(frequency_short)}} AS n
    FROM {{current_rows}} LEFT JOIN series_catalog USING (series_id))
SELECT series_id, obs_date, v AS lin,
       {{finite: v - p}} AS chg,
       {{finite: 100 * (v / nullif(p, 0) - 1)}} AS pch,
       {{finite: 100 * (pow(v / nullif(p, 0), n) - 1)}} AS pca,
       100 * ({{log: v}} - {{log: p}}) AS cch,
       n * cch AS cca,
       {{log: v}} AS log
FROM based
