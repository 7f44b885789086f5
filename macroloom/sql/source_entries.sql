/* the entries of the releases' source lists that have an id */
(SELECT release_id, r.name AS release_name, place, source.*
 FROM releases r, unnest(sources) WITH ORDINALITY AS listed(source, place)
 WHERE source.source_id IS NOT NULL)
