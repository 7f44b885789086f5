WITH outlines AS (
    SELECT shape_id, region_type, name AS region_name,
           CASE geometry ->> 'type'
               WHEN 'Polygon' THEN flatten(TRY_CAST(geometry -> 'coordinates' AS DOUBLE[][][]))
               WHEN 'MultiPolygon'
               THEN flatten(flatten(TRY_CAST(geometry -> 'coordinates' AS DOUBLE[][][][])))
           END AS vertices
    FROM (SELECT *, {{json_object: geometry_json}} AS geometry FROM region_shapes)),
corners AS (SELECT shape_id, unnest(vertices) AS vertex FROM outlines),
neighbours AS (
    SELECT DISTINCT a.shape_id, b.shape_id AS other_id
    FROM corners a JOIN corners b ON a.vertex = b.vertex AND a.shape_id < b.shape_id),
units AS (
    SELECT series_group, region_type, obs_date, shape_id, value,
           value - avg(value) OVER (PARTITION BY series_group, region_type, obs_date) AS z
    FROM {{regional_entries}} JOIN outlines USING (region_type, region_name)
    WHERE value IS NOT NULL AND vertices IS NOT NULL),
pairs AS (
    SELECT series_group, region_type, obs_date, count(*) AS pairs, sum(z * other_z) AS products
    FROM units
    JOIN neighbours USING (shape_id)
    JOIN (SELECT series_group, region_type, obs_date, shape_id AS other_id, z AS other_z FROM units)
         USING (series_group, region_type, obs_date, other_id)
    GROUP BY ALL)
SELECT series_group, region_type, obs_date, count(*) AS unit_count,
       coalesce(pairs, 0) AS pair_count,
       CASE WHEN min(value) < max(value) THEN count(*) / pairs * products / sum(z * z) END
           AS morans_i
FROM units LEFT JOIN pairs USING (series_group, region_type, obs_date)
GROUP BY series_group, region_type, obs_date, pairs, products
