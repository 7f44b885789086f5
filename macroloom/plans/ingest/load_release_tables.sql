WITH RECURSIVE nodes AS (
    SELECT response_id, [place] AS places, node, CAST(NULL AS BIGINT) AS nested_under
    FROM {{responses: elements}},
         unnest(json_extract(body, '$.elements.*')) WITH ORDINALITY AS tops(node, place)
    UNION ALL
    SELECT response_id, list_append(places, place), child, {{integer: node -> 'element_id'}}
    FROM nodes, unnest(json_extract(node, '$.children[*]')) WITH ORDINALITY AS below(child, place))
SELECT response_id,
       CAST(row_number() OVER (PARTITION BY response_id ORDER BY places) AS INTEGER) AS position,
       {{integer: node -> 'element_id'}} AS element_id,
       {{integer: node -> 'release_id'}} AS release_id,
       node ->> 'series_id' AS series_id, {{integer: node -> 'parent_id'}} AS parent_id,
       nested_under, CAST(len(places) AS INTEGER) AS depth,
       CAST(coalesce(json_array_length(node -> 'children'), 0) AS INTEGER) AS child_count,
       node ->> 'line' AS line, node ->> 'type' AS element_type, node ->> 'name' AS name,
       node ->> 'level' AS indent_level
FROM nodes
QUALIFY bool_and(element_type || name || element_id || release_id IS NOT NULL)
    OVER (PARTITION BY response_id)
