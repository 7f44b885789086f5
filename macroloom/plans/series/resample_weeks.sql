WITH coded AS (
    SELECT *, unnest(['w', 'wesu', 'wem', 'wetu', 'wew', 'weth', 'wef', 'wesa',
                      'bw', 'bwem', 'bwew']) AS frequency
    FROM {{current_rows}}
    WHERE series_id IN (SELECT series_id FROM series_catalog
                        WHERE lower(frequency_short) IN ('d', 'w')))
SELECT series_id, frequency, period_date, {{period_summary}}
FROM (SELECT *, {{period_label: frequency}} AS period_date FROM coded)
GROUP BY series_id, frequency, period_date
