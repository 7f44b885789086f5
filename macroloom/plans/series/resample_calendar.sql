SELECT series_id, frequency, period_date, {{period_summary}}
FROM (SELECT *, {{period_label: frequency}} AS period_date
      FROM (SELECT *, unnest(['m', 'q', 'sa', 'a']) AS frequency FROM {{current_rows}}))
GROUP BY series_id, frequency, period_date
