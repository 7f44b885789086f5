WITH pairs AS (
    SELECT *, count(*) OVER (PARTITION BY tag_name) AS carriers
    FROM (SELECT DISTINCT series_id, tag_name FROM series_tags))
SELECT a.tag_name, b.tag_name AS related_tag, count(*) AS shared_series,
       count(*) / a.carriers AS share,
       CAST(row_number() OVER (PARTITION BY a.tag_name ORDER BY count(*) DESC, b.tag_name)
           AS INTEGER)
           AS position
FROM pairs a JOIN pairs b ON a.series_id = b.series_id AND a.tag_name <> b.tag_name
GROUP BY a.tag_name, a.carriers, b.tag_name
QUALIFY position <= 20
