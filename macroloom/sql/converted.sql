/* the rows of table inputs at their frequency and in their units, per series $1 */
(WITH periods AS (
     SELECT $1, units, period_date,
            coalesce(CASE WHEN frequency LIKE 'w%' THEN 'w' WHEN frequency LIKE 'bw%' THEN 'bw' END,
                     frequency, own_frequency) AS plain,
            method, {{period_summary}}
     FROM (SELECT *, {{period_label: frequency}} AS period_date FROM inputs)
     GROUP BY $1, units, period_date, plain, method),
 numbered AS (
     SELECT *, CASE method WHEN 'avg' THEN avg_value WHEN 'sum' THEN sum_value
            ELSE eop_value END AS v,
            row_number() OVER (PARTITION BY $1 ORDER BY period_date) AS row_no,
            {{per_year: plain}} AS n
     FROM periods),
 based AS (
     SELECT *, lag(v) OVER (PARTITION BY $1 ORDER BY period_date) AS before,
            if(plain IN ('m', 'q', 'sa', 'a'), dated, counted) AS year_ago
     FROM (SELECT *, period_date - INTERVAL 12 MONTH AS base_date, row_no - n AS base_no
         FROM numbered)
     LEFT JOIN (SELECT $1, period_date AS base_date, v AS dated FROM numbered) USING ($1, base_date)
     LEFT JOIN (SELECT $1, row_no AS base_no, v AS counted FROM numbered) USING ($1, base_no))
 SELECT $1, period_date, {{finite: result}} AS value
 FROM (SELECT *, CASE units
                     WHEN 'lin' THEN v
                     WHEN 'chg' THEN v - before
                     WHEN 'ch1' THEN v - year_ago
                     WHEN 'pch' THEN 100 * (v / nullif(before, 0) - 1)
                     WHEN 'pc1' THEN 100 * (v / nullif(year_ago, 0) - 1)
                     WHEN 'pca' THEN 100 * (pow(v / nullif(before, 0), n) - 1)
                     WHEN 'cch' THEN 100 * ({{log: v}} - {{log: before}})
                     WHEN 'cca' THEN n * 100 * ({{log: v}} - {{log: before}})
                     WHEN 'log' THEN {{log: v}}
                 END AS result
       FROM based)
 WHERE method IN ('avg', 'sum', 'eop')
   AND units IN ('lin', 'chg', 'ch1', 'pch', 'pc1', 'pca', 'cch', 'cca', 'log'))
