/* the surprise index on every day with a surprise */
(WITH releases AS (
     SELECT *, year(obs_date) * 12 + month(obs_date) AS month
     FROM {{first_releases}}
     WHERE series_id IN {{monthly_series}} AND day(obs_date) = 1 AND value IS NOT NULL),
 changes AS (
     SELECT r.series_id, r.month, r.released_on, r.value - p.value AS change,
            greatest(r.released_on, p.released_on) AS known_on
     FROM releases r JOIN releases p ON p.series_id = r.series_id AND p.month = r.month - 1),
 surprises AS (
     SELECT c.released_on AS release_day,
            greatest(-3, least(3, (c.change - avg(h.change)) / stddev_samp(h.change))) AS surprise
     FROM changes c
     JOIN changes h ON h.series_id = c.series_id AND h.month BETWEEN c.month - 12 AND c.month - 1
     WHERE greatest(c.known_on, h.known_on) <= c.released_on
     GROUP BY c.series_id, c.month, c.released_on, c.change
     HAVING count(*) = 12 AND stddev_samp(h.change) > 1e-6)
 SELECT DISTINCT release_day,
        count(*) OVER (PARTITION BY release_day) AS surprise_count,
        avg(surprise) OVER (PARTITION BY release_day) AS mean_surprise,
        avg(surprise) OVER (ORDER BY release_day RANGE INTERVAL 89 DAY PRECEDING) AS index_value
 FROM surprises)
