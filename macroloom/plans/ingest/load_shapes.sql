WITH features AS (
    SELECT response_id, place, shape, feature,
           json_type(feature, '$.geometry.coordinates[*][*][0]')
           || json_type(feature, '$.geometry.coordinates[*][*][*][0]') AS first_entries
    FROM {{responses: shapes}},
         unnest(json_extract(body, '$.features[*]')) WITH ORDINALITY AS listed(feature, place))
SELECT response_id, CAST(place AS INTEGER) AS position, shape AS region_type,
       feature ->> 'id' AS feature_id, feature ->> '$.properties.name' AS name,
       feature ->> '$.geometry.type' AS geometry_type,
       CAST(coalesce(len([t FOR t IN first_entries IF t <> 'ARRAY']), 0) AS INTEGER) AS point_count,
       feature ->> 'geometry' AS geometry_json, feature ->> 'properties' AS properties_json
FROM features
