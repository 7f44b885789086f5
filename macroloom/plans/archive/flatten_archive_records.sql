WITH records AS (SELECT DISTINCT * FROM archive_records),
subjects AS (
    SELECT record_id, 'topic' AS facet, subject.topic AS entries FROM records
    UNION ALL SELECT record_id, 'theme', subject.theme FROM records
    UNION ALL SELECT record_id, 'geographic', subject.geographic FROM records),
texts AS (
    SELECT record_id, 'title' AS facet, [t.title FOR t IN title_info] AS entries FROM records
    UNION ALL SELECT record_id, 'language', languages FROM records
    UNION ALL SELECT record_id, 'genre', genres FROM records
    UNION ALL SELECT record_id, 'date_issued', origin_info.date_issued FROM records)
SELECT record_id, 'name' AS facet, CAST(place AS INTEGER) AS position,
       entry.name_part AS entry_text,
       entry.author_id AS ref_id, entry.role AS name_role
FROM records, unnest(name_info) WITH ORDINALITY AS listed(entry, place)
UNION ALL
SELECT record_id, facet, CAST(place AS INTEGER), entry.label, entry.subject_id, NULL
FROM subjects, unnest(entries) WITH ORDINALITY AS listed(entry, place)
UNION ALL
SELECT record_id, facet, CAST(place AS INTEGER), entry, NULL, NULL
FROM texts, unnest(entries) WITH ORDINALITY AS listed(entry, place)
