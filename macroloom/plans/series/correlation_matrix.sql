WITH lines AS (
    SELECT release_id, parent_id, series_id, obs_date, value
    FROM (SELECT DISTINCT release_id, parent_id, series_id FROM release_elements)
    JOIN {{current_rows}} USING (series_id)
    WHERE value IS NOT NULL)
SELECT release_id, parent_id, a.series_id AS series_a, b.series_id AS series_b,
       count(*) AS date_count,
       CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
            THEN corr(a.value, b.value) END AS correlation
FROM lines a JOIN lines b USING (release_id, parent_id, obs_date)
WHERE a.series_id < b.series_id
GROUP BY release_id, parent_id, a.series_id, b.series_id
