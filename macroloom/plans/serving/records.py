"""Serve requests for individual records in the document archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract, struct

from macroloom.functions.core import lookup
from macroloom.operators import archive
from macroloom.operators.joins import lookup_join
from macroloom.sources.output import Output
from macroloom.sources.scratch import materialize, materialize_for_join
from macroloom.sources.tables import LandedTables

_RECORD_TYPES = ("title", "item", "timeline")
# Maps each subject kind that has an endpoint to the entity name used in its path.
_SUBJECT_ENTITIES = {"topic": "subject", "theme": "theme"}
_ENTITY_PATH_PATTERN = r"\A/(title|item|timeline|author|subject|theme)/([0-9]+)(?:/|\z)"
_ENTITY_KEY = ["entity", "entity_id"]


def serve_archive_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resolve requests from both logs to a title, item, timeline, author, subject or theme.

    A listing request resolves to the listing's parent record, and parameters are ignored. Authors,
    subjects and themes are returned with their most frequent label and record count. Results are
    written to ``archive_record_answers``, which also stores the full ``record`` for titles, items
    and timelines.
    """
    landed = LandedTables(spark, data_dir)
    entity, entity_id = (
        regexp_extract("endpoint", _ENTITY_PATH_PATTERN, group) for group in (1, 2)
    )
    parsed_requests = landed.both_logs().select(
        "source_table",
        "request_id",
        entity.alias("entity"),
        entity_id.try_cast("bigint"),
    )
    requests = materialize(
        parsed_requests.toDF("source_table", "request_id", *_ENTITY_KEY)
        .dropna()
        .distinct()
    )
    requested_keys = materialize_for_join(requests.select(_ENTITY_KEY).distinct())
    matched_entities = _look_up_entities(
        landed["archive_records"], requested_keys
    ).withColumn("found", lit(True))
    results = lookup_join(
        requests, matched_entities, _ENTITY_KEY, spread_by="request_id", how="left"
    ).select(
        *requests.columns,
        col("found").isNotNull().alias("found"),
        *("label", "record_count", "record.parent_id"),
        col("record.name_info.name_part").alias("author_names"),
        col("record.origin_info.date_issued").alias("dates_issued"),
        *("record.languages", "record.genres", "record.abstracts"),
        *("record.access_condition", "record.url", "record"),
    )
    table = Output(spark, output_dir).table("archive_record_answers")
    return table.replace(results).read().drop("record")


def _look_up_entities(records: DataFrame, requested_keys: DataFrame) -> DataFrame:
    """Return the matching entities, each with its ``label`` and ``record`` or ``record_count``."""
    full_records = records.where(col("record_type").isin(*_RECORD_TYPES)).select(
        "record_type", "record_id", archive.main_title(), struct("*")
    )
    subject_entity = lookup(_SUBJECT_ENTITIES, col("subject_kind"))
    names = archive.extract_name_entries(records)
    subjects = archive.extract_subject_entries(records)
    mentions = (
        names.select(lit("author"), "author_id", "name_part", "record_id")
        .union(subjects.select(subject_entity, "subject_id", "label", "record_id"))
        .toDF(*_ENTITY_KEY, "label", "record_id")
    )
    matched_records = (
        full_records.toDF(*_ENTITY_KEY, "label", "record")
        .join(requested_keys, _ENTITY_KEY, "semi")
        .distinct()
    )
    record_counts = archive.build_directory(
        mentions.join(requested_keys, _ENTITY_KEY, "semi"),
        _ENTITY_KEY,
        "label",
        "label",
    )
    return matched_records.unionByName(record_counts, allowMissingColumns=True)
