"""Flatten nested archive records into tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    inline,
    lit,
    posexplode,
    struct,
)

from macroloom.operators.archive import SUBJECT_KINDS, main_title
from macroloom.sources.output import Output
from macroloom.sources.scratch import cached
from macroloom.sources.tables import LandedTables


def flatten_archive_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Explode each record's titles, names, subjects, languages, genres and issue dates.

    Each facet is written to its own ``facet=<name>`` partition of ``archive_facets``, with one row
    per array element. ``archive_records`` stores the flat fields of every record, including those
    with no facet entries. Returns all facets.
    """
    output = Output(spark, output_dir)
    facets = [
        _build_facet("title", "title_info.title"),
        _build_facet(
            "name", "name_info.name_part", "name_info.author_id", "name_info.role"
        ),
        *(
            _build_facet(kind, f"subject.{kind}.label", f"subject.{kind}.subject_id")
            for kind in SUBJECT_KINDS
        ),
        _build_facet("language", "languages"),
        _build_facet("genre", "genres"),
        _build_facet("date_issued", "origin_info.date_issued"),
    ]
    with cached(LandedTables(spark, data_dir)["archive_records"].distinct()) as records:
        output.table("archive_records").replace(_select_flat_fields(records))
        entries = (
            records.select("record_id", inline(array(*facets)))
            .select("record_id", "facet", posexplode("entries").alias("place", "entry"))
            .select(
                "record_id", "facet", (col("place") + 1).alias("position"), "entry.*"
            )
        )
        return (
            output.table("archive_facets", folder_by=["facet"]).replace(entries).read()
        )


def _build_facet(name: str, *array_cols: str) -> Column:
    """Build a struct of a facet's name and entries from parallel arrays of texts, IDs and roles."""
    # Pass empty arrays for missing fields; arrays_zip pads them with nulls.
    padding = [array()] * (3 - len(array_cols))
    entries = arrays_zip(*array_cols, *padding).cast(
        "array<struct<entry_text string, ref_id bigint, name_role string>>"
    )
    return struct(lit(name).alias("facet"), entries.alias("entries"))


def _select_flat_fields(records: DataFrame) -> DataFrame:
    return records.select(
        "record_id",
        "record_type",
        "parent_id",
        "seq",
        main_title().alias("title"),
        "origin_info.issuance",
        "origin_info.frequency",
        "abstracts",
        "type_of_resource",
        "access_condition",
        "url",
    )
