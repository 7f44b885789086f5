"""Tag statistics, search and co-occurrence, derived from ``series_tags``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count_distinct, desc, lit

from macroloom.functions.text import contains_all_terms, words
from macroloom.operators.cooccurrence import find_top_related_tags
from macroloom.operators.ranking import number_rows
from macroloom.operators.tags import build_tag_directory, get_distinct_tag_pairs
from macroloom.options import parse_count
from macroloom.sources.output import Output
from macroloom.sources.scratch import materialize
from macroloom.sources.tables import LandedTables


def tag_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild ``tag_directory``: each tag's group, series count, popularity and creation time."""
    directory = build_tag_directory(LandedTables(spark, data_dir)["series_tags"])
    return Output(spark, output_dir).table("tag_directory").replace(directory).read()


def tag_search(
    spark: SparkSession,
    data_dir: str,
    *,
    text: str = "trade term",
    group_id: str = "gen"
) -> DataFrame:
    """Return a group's tags whose name or notes contain every word of ``text``, most used first."""
    is_match = (col("group_id") == group_id) & contains_all_terms(
        words(lit(text)), col("tag_name"), col("notes")
    )
    matched_tags = (
        LandedTables(spark, data_dir)["series_tags"]
        .groupBy("tag_name")
        .agg(
            count_distinct("series_id").alias("series_count"),
            bool_or(is_match).alias("found"),
        )
        .where("found")
    )
    ranked = number_rows(matched_tags, [], [desc("series_count"), "tag_name"])
    return ranked.select("tag_name", "series_count", "position")


def tag_cooccurrence(
    spark: SparkSession, data_dir: str, *, count: int = 20
) -> DataFrame:
    """Return each tag's top co-occurring tags and the ``share`` of its series that have both."""
    parse_count(count, "count")
    pairs = materialize(
        get_distinct_tag_pairs(LandedTables(spark, data_dir)["series_tags"])
    )
    related_tags = find_top_related_tags(pairs, count).join(
        pairs.groupBy("tag_name").count(), "tag_name"
    )
    share = col("shared_series") / col("count")
    return related_tags.select(
        "tag_name", "related_tag", "shared_series", share.alias("share"), "position"
    )
