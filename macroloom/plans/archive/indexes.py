"""Archive indexes by title, table of contents, author, subject and timeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from macroloom.operators import archive
from macroloom.operators.archive import SUBJECT_KEY
from macroloom.operators.joins import lookup_join
from macroloom.operators.ranking import number_rows, page_number
from macroloom.operators.winners import mode_per_key
from macroloom.options import parse_count
from macroloom.sources.scratch import materialize
from macroloom.sources.tables import LandedTables


def archive_title_items(
    spark: SparkSession, data_dir: str, *, page_size: int = 10
) -> DataFrame:
    """Paginate each title's items in sequence order. Items without a sequence number sort last."""
    parse_count(page_size, "page_size")
    return archive.number_title_items(
        LandedTables(spark, data_dir)["archive_records"]
    ).select(
        col("record_id").alias("item_id"),
        col("parent_id").alias("title_id"),
        col("parent_title").alias("title_name"),
        col("title").alias("item_name"),
        "position",
        page_number(col("position"), page_size).alias("page_no"),
        col("group_size").alias("item_count"),
    )


def archive_contents_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table of contents of each title and item, with outline numbers such as ``2.1.3``.

    Entries whose ancestry leads to a missing parent, another record type or a cycle are excluded.
    """
    entries = archive.contents(LandedTables(spark, data_dir)["archive_records"])
    return entries.select(
        "toc_id", "owner_id", size("numbers").alias("depth"), "outline", "title"
    )


def archive_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per author with the most common name spelling and the record count."""
    return archive.authors(
        archive.extract_credit_entries(LandedTables(spark, data_dir)["archive_records"])
    )


def archive_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per topic, theme and place with its most common label and record count."""
    return archive.subjects(
        archive.extract_subject_entries(
            LandedTables(spark, data_dir)["archive_records"]
        )
    )


def archive_author_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's records by role, with the name spelling used by the most records."""
    credits = materialize(
        archive.extract_credit_entries(LandedTables(spark, data_dir)["archive_records"])
    )
    role_key = ["author_id", "name_role"]
    records = credits.select(*role_key, "record_id", "title").distinct()
    author_names = mode_per_key(credits, ["author_id"], "name_part", "record_id")
    role_counts = (
        records.groupBy(role_key).count().join(author_names, "author_id", "left")
    )
    return lookup_join(records, role_counts, role_key, spread_by="record_id").select(
        *role_key,
        "record_id",
        col("name_part").alias("author_name"),
        col("count").alias("role_records"),
        "title",
    )


def archive_subject_index(
    spark: SparkSession, data_dir: str, *, page_size: int = 100
) -> DataFrame:
    """Paginate the records of each topic, theme and place, using its most common label."""
    parse_count(page_size, "page_size")
    entries = materialize(
        archive.extract_subject_entries(
            LandedTables(spark, data_dir)["archive_records"]
        )
    )
    labels = mode_per_key(entries, SUBJECT_KEY, "label", "record_id")
    labelled = lookup_join(
        entries.drop("label"), labels, SUBJECT_KEY, spread_by="record_id", how="left"
    )
    return number_rows(labelled.distinct(), SUBJECT_KEY, ["record_id"]).select(
        *SUBJECT_KEY,
        "record_id",
        col("label").alias("subject_label"),
        col("group_size").alias("record_count"),
        page_number(col("position"), page_size).alias("page_no"),
    )


def archive_timeline_events(
    spark: SparkSession, data_dir: str, *, page_size: int = 10
) -> DataFrame:
    """Paginate each timeline's events by date. A bare year or month resolves to its first day."""
    parse_count(page_size, "page_size")
    return archive.number_timeline_events(
        LandedTables(spark, data_dir)["archive_records"]
    ).select(
        col("record_id").alias("event_id"),
        col("parent_id").alias("timeline_id"),
        "event_date",
        "position",
        page_number(col("position"), page_size).alias("page_no"),
        "title",
    )
