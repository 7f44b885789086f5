/* for each request of table asked, its page of the tags of its series in table scope */
(WITH counted AS (
     SELECT request_id, tag_name, count(DISTINCT series_id) AS own_count
     FROM scope
     JOIN (SELECT request_id, first_day, last_day FROM asked) USING (request_id)
     LEFT JOIN (SELECT series_id, title, realtime_start, realtime_end FROM series_catalog)
         USING (series_id)
     JOIN series_tags USING (series_id)
     WHERE title IS NULL OR {{valid_in_period}}
     GROUP BY ALL),
 described AS (
     SELECT tag_name, lower(concat_ws(' ', tag_name, string_agg(DISTINCT notes, ' '))) AS text
     FROM series_tags
     GROUP BY tag_name),
 sound AS (
     SELECT *, coalesce(p ->> 'order_by', 'series_count') AS order_by,
            p ->> 'tag_group_id' AS asked_group
     FROM asked
     WHERE {{sound_sorted_page}} AND {{sound_period}}
       AND {{text_or_absent: tag_group_id}} AND {{text_or_absent: tag_names}}
       AND order_by IN ('series_count', 'popularity', 'created', 'name', 'group_id')),
 found AS (
     SELECT *, if(endpoint = '/series/tags', series_count, own_count) AS shown_count,
            CASE order_by
                WHEN 'name' THEN tag_name
                WHEN 'group_id' THEN group_id
                WHEN 'created' THEN CAST(created AS VARCHAR)
                WHEN 'popularity' THEN CAST(popularity + 5000000000 AS VARCHAR)
                ELSE CAST(shown_count + 5000000000 AS VARCHAR)
            END AS sort_value
     FROM sound
     JOIN counted USING (request_id)
     JOIN described USING (tag_name)
     JOIN {{tag_directory}} USING (tag_name)
     WHERE group_id = coalesce(asked_group, group_id) AND $1
       AND coalesce(len([term FOR term IN terms IF NOT contains(text, term)]), 0) = 0)
 SELECT request_id, tag_name,
        row_number() OVER (
            PARTITION BY request_id
            ORDER BY if(downward, NULL, sort_value) NULLS LAST,
                     if(downward, sort_value, NULL) DESC NULLS LAST, tag_name) AS position,
        shown_count AS series_count, group_id, popularity, created
 FROM found
 QUALIFY {{on_page: 1000}})
