/* whether the list tags has all tag_names of the request and none of its exclude_tag_names */
({{text_or_absent: tag_names}} AND {{text_or_absent: exclude_tag_names}}
 AND list_has_all(coalesce(tags, []), coalesce(split(p ->> 'tag_names', ';'), []))
 AND NOT coalesce(list_has_any(tags, split(p ->> 'exclude_tag_names', ';')), false))
