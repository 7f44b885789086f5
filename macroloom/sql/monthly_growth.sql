/* the monthly average of every series that is at least monthly, and its growth on the year */
(WITH months AS (
     SELECT series_id, CAST(date_trunc('month', obs_date) AS DATE) AS month_start,
            avg(value) AS monthly_value
     FROM {{current_rows}}
     WHERE series_id IN (SELECT series_id FROM series_catalog
                         WHERE lower(frequency_short) IN ('d', 'w', 'bw', 'm'))
     GROUP BY ALL)
 SELECT m.*, base.monthly_value AS year_ago_value,
        CASE WHEN abs(base.monthly_value) > 1e-9
             THEN 100 * (m.monthly_value / base.monthly_value - 1) END AS pct_change
 FROM months m
 LEFT JOIN months base
        ON base.series_id = m.series_id AND base.month_start = m.month_start - INTERVAL 12 MONTH)
