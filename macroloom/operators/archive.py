"""Flattened views of the document archive's nested records. Duplicate records count once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    count_distinct,
    create_map,
    explode,
    inline,
    lit,
)

from macroloom.functions.core import first_element
from macroloom.functions.parsing import to_first_day
from macroloom.operators.forest import label_forest
from macroloom.operators.hierarchy import resolve_ancestry
from macroloom.operators.joins import lookup_join
from macroloom.operators.ranking import number_rows
from macroloom.operators.winners import mode_per_key

# Roles that a person or organization can have on a record.
NAME_ROLES = ("creator", "contributor", "editor", "repository", "uncertain", "subject")
SUBJECT_KINDS = ("topic", "theme", "geographic")
SUBJECT_KEY = ["subject_kind", "subject_id"]

# Default number of entries per page when a request specifies no limit.
PAGE_SIZE = 10


def main_title() -> Column:
    """Return the record's first title, or null if it has none."""
    return first_element(col("title_info.title"))


def filter_records_by_type(
    records: DataFrame, *record_types: str, **columns: Column
) -> DataFrame:
    """Return distinct, flattened records of the given types.

    The output has ``record_id``, ``parent_id``, ``seq``, ``title`` and any extra ``columns``.
    """
    filtered = records.where(col("record_type").isin(*record_types))
    extra_cols = (column.alias(name) for name, column in columns.items())
    flat = filtered.select(
        "record_id", "parent_id", "seq", main_title().alias("title"), *extra_cols
    )
    return flat.distinct()


def _seq_order() -> list[Column]:
    return [col("seq").asc_nulls_last(), col("record_id")]


def _select_parents(records: DataFrame, *record_types: str) -> DataFrame:
    parents = filter_records_by_type(
        records, *record_types, parent_type=col("record_type")
    )
    return parents.select(
        col("record_id").alias("parent_id"),
        "parent_type",
        col("title").alias("parent_title"),
    )


def join_items_to_titles(records: DataFrame) -> DataFrame:
    """Return items whose parent is a title, adding ``parent_title``."""
    items = filter_records_by_type(records, "item")
    titles = _select_parents(records, "title")
    return lookup_join(items, titles, ["parent_id"], "record_id")


def number_title_items(records: DataFrame) -> DataFrame:
    """Number the items within each title in ``seq`` order."""
    return number_rows(join_items_to_titles(records), ["parent_id"], _seq_order())


def join_events_to_timelines(records: DataFrame) -> DataFrame:
    """Return events whose parent is a timeline, with their first issue date as ``event_date``."""
    event_date = to_first_day(first_element(col("origin_info.date_issued")))
    events = filter_records_by_type(records, "event", event_date=event_date)
    return events.join(_select_parents(records, "timeline"), "parent_id", "semi")


def number_timeline_events(records: DataFrame) -> DataFrame:
    """Number the events within each timeline by date, with undated events last."""
    date_order = [col("event_date").asc_nulls_last(), "record_id"]
    return number_rows(join_events_to_timelines(records), ["parent_id"], date_order)


def contents(records: DataFrame) -> DataFrame:
    """Return table-of-contents entries under a title or item, with ``owner_id`` and ``owner_type``.

    ``path_ids`` lists the entries from the top level down to this entry, and ``numbers`` gives the
    position of each among its siblings.
    """
    numbered = number_rows(
        filter_records_by_type(records, "toc"), ["parent_id"], _seq_order()
    )
    with_ancestry = resolve_ancestry(
        numbered, "record_id", col("parent_id"), label="position"
    )
    entries = with_ancestry.select(
        col("record_id").alias("toc_id"),
        col("missing_id").alias("owner_id"),
        col("path.id").alias("path_ids"),
        col("path.label").alias("numbers"),
        "title",
    )
    outline = array_join(col("numbers").cast("array<string>"), ".")
    return entries.join(_select_toc_owners(records), "owner_id").withColumn(
        "outline", outline
    )


def label_toc_entries(records: DataFrame) -> DataFrame:
    """Return the ``contents`` entries with ``label_forest`` labels, which stay small at any depth."""
    entries = filter_records_by_type(records, "toc")
    labelled = label_forest(entries, "record_id", "parent_id", order=_seq_order())
    with_owner = labelled.withColumnRenamed("top_parent_id", "owner_id")
    return lookup_join(
        with_owner, _select_toc_owners(records), ["owner_id"], spread_by="record_id"
    )


def _select_toc_owners(records: DataFrame) -> DataFrame:
    return (
        _select_parents(records, "title", "item")
        .drop("parent_title")
        .toDF("owner_id", "owner_type")
    )


def extract_name_entries(records: DataFrame) -> DataFrame:
    """Return name entries that have an author id, regardless of ``name_role``."""
    names = records.select(
        "record_id", main_title().alias("title"), inline("name_info")
    )
    return names.where(col("author_id").isNotNull()).withColumnRenamed(
        "role", "name_role"
    )


def extract_credit_entries(records: DataFrame) -> DataFrame:
    """Return distinct name entries that have an author id and a known role."""
    return (
        extract_name_entries(records)
        .where(col("name_role").isin(*NAME_ROLES))
        .distinct()
    )


def authors(credit_entries: DataFrame) -> DataFrame:
    """Return each author's most frequent name as ``author_name``, with ``record_count``."""
    return build_directory(credit_entries, ["author_id"], "name_part", "author_name")


def extract_subject_entries(records: DataFrame, *extra_cols: str) -> DataFrame:
    """Return distinct subject entries that have an id, across all three subject kinds."""
    entries_by_kind = create_map(
        *(arg for kind in SUBJECT_KINDS for arg in (lit(kind), col("subject")[kind]))
    )
    exploded = records.select(
        "record_id",
        *extra_cols,
        explode(entries_by_kind).alias("subject_kind", "entries")
    )
    entries = exploded.select(
        "subject_kind", inline("entries"), "record_id", *extra_cols
    )
    return entries.where(col("subject_id").isNotNull()).distinct()


def subjects(entries: DataFrame) -> DataFrame:
    """Return each subject's most frequent label as ``subject_label``, with ``record_count``."""
    return build_directory(entries, SUBJECT_KEY, "label", "subject_label")


def build_directory(
    entries: DataFrame, key: list[str], name_col: str, alias: str
) -> DataFrame:
    """Return, per key, the ``name_col`` value on the most records as ``alias``, with ``record_count``."""
    counts = entries.groupBy(key).agg(count_distinct("record_id").alias("record_count"))
    names = mode_per_key(entries, key, name_col, "record_id").withColumnRenamed(
        name_col, alias
    )
    return names.join(counts, key, "right")
