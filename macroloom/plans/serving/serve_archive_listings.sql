WITH asked AS (
    SELECT request_id, page_size, regexp_replace(endpoint, '/0+(\d)', '/\1') AS path,
           CAST(greatest({{integer: p -> 'page'}}, 1) - 1 AS HUGEINT) * coalesce(page_size, 1000)
               AS skipped
    FROM {{calls: /author|/toc/\d+|/(subject|theme)/\d+/records|/timeline/\d+/events}}
    WHERE source_table = 'listing_log' AND {{count_or_absent: limit}} AND {{count_or_absent: page}})
SELECT request_id, entry_id,
       row_number() OVER (PARTITION BY request_id ORDER BY place NULLS LAST, entry_id) AS position,
       count(*) OVER (PARTITION BY request_id) AS match_count, label
FROM asked JOIN {{archive_listings}} USING (path)
QUALIFY {{on_page: 1000}}
