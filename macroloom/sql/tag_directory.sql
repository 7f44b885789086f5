/* the facts on every tag */
(SELECT tag_name, group_id, series_count, popularity, created
 FROM (SELECT tag_name, count(DISTINCT series_id) AS series_count, max(popularity) AS popularity,
              min({{instant: created}}) AS created
       FROM series_tags
       GROUP BY tag_name)
 JOIN (SELECT tag_name, group_id
       FROM series_tags
       GROUP BY tag_name, group_id
       QUALIFY row_number() OVER (
           PARTITION BY tag_name ORDER BY count(DISTINCT series_id) DESC, group_id) = 1)
 USING (tag_name))
