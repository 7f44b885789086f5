"""Filter series by tag and aggregate tags over series. Tag names are matched exactly."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    arrays_overlap,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    size,
    when,
)

from macroloom.functions.core import string_array
from macroloom.functions.parsing import to_instant
from macroloom.operators.winners import mode_per_key

# Fields that tag lists can be sorted by.
TAG_SORT_FIELDS = ("series_count", "popularity", "created", "name", "group_id")


def get_distinct_tag_pairs(series_tags: DataFrame) -> DataFrame:
    """Return the distinct ``series_id`` and ``tag_name`` pairs."""
    return series_tags.select("series_id", "tag_name").distinct()


def build_tag_directory(series_tags: DataFrame) -> DataFrame:
    """Return each tag's most common group, series count, max popularity and first creation time."""
    tag_stats = series_tags.groupBy("tag_name").agg(
        count_distinct("series_id").alias("series_count"),
        F.max("popularity").alias("popularity"),
        F.min(to_instant(col("created"))).alias("created"),
    )
    return mode_per_key(series_tags, ["tag_name"], "group_id", "series_id").join(
        tag_stats, "tag_name"
    )


def filter_by_tags(
    df: DataFrame,
    series_tags: DataFrame,
    required: Sequence[str],
    excluded: Sequence[str],
) -> DataFrame:
    """Keep rows whose series has all required tags and no excluded tags."""
    if required:
        required_pairs = get_distinct_tag_pairs(
            series_tags.where(col("tag_name").isin(*required))
        )
        matching_series = (
            required_pairs.groupBy("series_id")
            .count()
            .where(col("count") == len(set(required)))
        )
        df = df.join(matching_series, "series_id", "semi")
    if excluded:
        excluded_series = series_tags.where(col("tag_name").isin(*excluded)).select(
            "series_id"
        )
        df = df.join(excluded_series.distinct(), "series_id", "anti")
    return df


def count_tag_facets(
    members: DataFrame,
    series_tags: DataFrame,
    required: Sequence[str],
    excluded: Sequence[str],
    facet: Sequence[str] = ("tag_name",),
) -> DataFrame:
    """Count the series of each group by tag, overall and within a tag selection.

    ``members`` holds distinct rows of ``series_id`` and any grouping columns. ``related_count`` is
    the number of series that would still match if the tag were added to the selection, so it is
    null for tags that are already required. ``popularity`` is the maximum over the counted rows.
    """
    group_columns = [name for name in members.columns if name != "series_id"]
    tagged = series_tags.groupBy("series_id", *facet).agg(
        F.max("popularity").alias("popularity")
    )
    tag = col("tag_name")
    required_tags = string_array(required)
    filter_tags = series_tags.where(
        array_contains(string_array([*required, *excluded]), tag)
    )
    tags_by_series = filter_tags.groupBy("series_id").agg(
        collect_set(tag).alias("tags")
    )
    is_required = array_contains(required_tags, tag)
    is_selected = matches_tag_filter(col("tags"), required_tags, string_array(excluded))
    return (
        members.join(tags_by_series, "series_id", "left")
        .select(*members.columns, is_selected.alias("selected"))
        .join(tagged, "series_id")
        .groupBy(*group_columns, *facet)
        .agg(
            count("*").alias("series_count"),
            when(~is_required, count_if("selected")).alias("related_count"),
            F.max("popularity").alias("popularity"),
        )
    )


def matches_tag_filter(tags: Column, required: Column, excluded: Column) -> Column:
    """Return whether ``tags`` has all required and no excluded tags, treating null as empty."""
    tags = coalesce(tags, string_array([]))
    return (size(array_except(required, tags)) == 0) & ~arrays_overlap(excluded, tags)
