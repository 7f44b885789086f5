WITH held AS {{current_rows}},
counted AS (
    SELECT series_id, count(*) AS row_count, count(*) - count(value) AS missing_count,
           min(obs_date) AS first_date, max(obs_date) AS last_date
    FROM held
    GROUP BY series_id),
series AS (
    SELECT *, lower(frequency_short) AS code,
           coalesce(observation_start, first_date) AS span_start,
           coalesce(observation_end, last_date) AS span_end,
           code IN ('d', 'w', 'bw', 'm', 'q', 'sa', 'a')
               AND span_start IS NOT NULL AND span_end IS NOT NULL AS has_periods
    FROM series_catalog
    FULL JOIN (SELECT series_id, count(DISTINCT obs_date) AS dates FROM observations GROUP BY ALL)
        USING (series_id)
    LEFT JOIN counted USING (series_id)),
expected AS (
    SELECT DISTINCT series_id, {{period_label: code}} AS period
    FROM (SELECT series_id, code, span_start + CAST(step AS INTEGER) AS obs_date
          FROM (SELECT series_id, code, span_start, unnest(range(span_end - span_start + 1)) AS step
                FROM series WHERE has_periods))
    WHERE code <> 'd' OR isodow(obs_date) <= 5),
marked AS (
    SELECT *, count(is_held) OVER (PARTITION BY series_id ORDER BY period) AS run
    FROM expected
    LEFT JOIN (SELECT DISTINCT series_id, {{period_label: code}} AS period, true AS is_held
               FROM held JOIN series USING (series_id)) USING (series_id, period)),
gaps AS (
    SELECT series_id, sum(periods) AS periods, sum(absent) AS absent, max(absent) AS longest
    FROM (SELECT series_id, count(*) AS periods, count(*) - count(is_held) AS absent
          FROM marked GROUP BY series_id, run)
    GROUP BY series_id)
SELECT series_id, title IS NOT NULL AS is_listed, coalesce(row_count, 0) AS row_count,
       coalesce(missing_count, 0) AS missing_count,
       coalesce(dates, 0) - coalesce(row_count, 0) AS withdrawn_count, first_date, last_date,
       CAST(if(has_periods, coalesce(periods, 0), NULL) AS BIGINT) AS expected_periods,
       CAST(if(has_periods, coalesce(absent, 0), NULL) AS BIGINT) AS absent_periods,
       if(has_periods, coalesce(longest, 0), NULL) AS longest_gap
FROM series LEFT JOIN gaps USING (series_id)
