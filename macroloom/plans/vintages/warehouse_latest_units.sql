WITH in_force AS (
    SELECT r.*, lower(frequency_short) AS frequency
    FROM {{current_rows}} r LEFT JOIN series_catalog USING (series_id))
SELECT series_id, obs_date, realtime_start, value AS lin,
       {{finite: value - previous}} AS chg,
       {{finite: 100 * (value / nullif(previous, 0) - 1)}} AS pch,
       {{finite: 100 * (pow(value / nullif(previous, 0), n) - 1)}} AS pca,
       100 * ({{log: value}} - {{log: previous}}) AS cch,
       n * cch AS cca,
       {{log: value}} AS log,
       {{finite: value - year_ago}} AS ch1,
       {{finite: 100 * (value / nullif(year_ago, 0) - 1)}} AS pc1
FROM (SELECT *, {{per_year: frequency}} AS n FROM {{with_bases: in_force}})
