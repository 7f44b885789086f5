"""Reports on the category tree."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    col,
    count_distinct,
    count_if,
    explode,
    lit,
    when,
    zeroifnull,
)

from macroloom.operators.catalog import popularity_order, popularity_key
from macroloom.operators.categories import (
    TREE,
    category_ancestry,
    category_relations,
    labelled_categories,
)
from macroloom.operators.hierarchy import ROOT
from macroloom.operators.ranking import top_n_per_group
from macroloom.operators.rollups import compute_subtree_totals
from macroloom.options import parse_count
from macroloom.sources.tables import LandedTables

# Total path size is quadratic in tree depth. Up to this many categories, paths stay small for any
# tree shape and need far fewer stages than interval labels.
_MAX_CATEGORIES_FOR_PATH_ROLLUP = 2000


def category_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's root, depth, path of names and child count.

    Categories under an unknown parent or a cycle are kept, with a null root, depth and path.
    """
    categories = LandedTables(spark, data_dir)["categories"]
    child_counts = (
        categories.where(col("parent_id") != col("category_id"))
        .groupBy(col("parent_id").alias("category_id"))
        .count()
    )
    path = when(col("walk_end") == ROOT, col("path"))
    return (
        category_ancestry(categories)
        .join(child_counts, "category_id", "left")
        .select(
            "category_id",
            path[0]["id"].alias("root_id"),
            (array_size(path) - 1).alias("depth"),
            path["label"].alias("path_names"),
            zeroifnull("count").alias("child_count"),
        )
    )


def category_subtree_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category count, distinct series counts and most popular series of each subtree."""
    landed = LandedTables(spark, data_dir)
    use_path_rollup = landed["categories"].count() <= _MAX_CATEGORIES_FOR_PATH_ROLLUP
    return (
        _compute_totals_by_paths(landed)
        if use_path_rollup
        else _compute_totals_by_labels(landed)
    )


def _compute_totals_by_labels(landed: LandedTables) -> DataFrame:
    popularity_keys = landed["series_catalog"].select(
        "series_id", popularity_key().alias("top")
    )
    category_series = (
        landed["series_categories"]
        .distinct()
        .join(popularity_keys, "series_id", "left")
    )
    labelled = labelled_categories(landed["categories"])
    return compute_subtree_totals(
        labelled, category_series, *TREE, folds={"top": F.min}
    ).select(
        "category_id",
        col("node_count").alias("category_count"),
        "direct_series",
        "subtree_series",
        col("top.series_id").alias("top_series_id"),
    )


def _compute_totals_by_paths(landed: LandedTables) -> DataFrame:
    subtrees = category_ancestry(landed["categories"]).select(
        explode("path.id").alias("top_id"), "category_id"
    )
    catalog_series = landed["series_catalog"].select(
        "series_id", "popularity", lit(True).alias("listed")
    )
    totals = (
        landed["series_categories"]
        .distinct()
        .join(catalog_series, "series_id", "left")
        .join(subtrees, "category_id")
        .groupBy("top_id", *catalog_series.columns)
        .agg(bool_or(col("top_id") == col("category_id")).alias("direct"))
        .groupBy("top_id")
        .agg(
            count_if("direct").alias("direct_series"),
            F.count("*").alias("subtree_series"),
            F.min(when(col("listed"), popularity_key()))["series_id"].alias(
                "top_series_id"
            ),
        )
    )
    return (
        subtrees.groupBy("top_id")
        .agg(F.count("*").alias("category_count"))
        .join(totals, "top_id", "left")
        .fillna(0, ["direct_series", "subtree_series"])
        .withColumnRenamed("top_id", "category_id")
    )


def category_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's children and related categories, with their direct series counts."""
    landed = LandedTables(spark, data_dir)
    links = category_relations(landed["categories"])
    series_counts = (
        landed["series_categories"]
        .groupBy(col("category_id").alias("linked_id"))
        .agg(count_distinct("series_id").alias("series"))
    )
    links_with_counts = links.join(series_counts, "linked_id", "left")
    return links_with_counts.select(
        *links.columns, zeroifnull("series").alias("linked_series")
    )


def category_top_series(
    spark: SparkSession, data_dir: str, *, count: int = 10
) -> DataFrame:
    """Return the most popular series assigned directly to each category."""
    parse_count(count, "count")
    landed = LandedTables(spark, data_dir)
    category_series = (
        landed["series_categories"]
        .distinct()
        .join(landed["series_catalog"], "series_id")
    )
    # Drop unknown categories after ranking: joining first would send a skewed category to one task.
    top_series = top_n_per_group(
        category_series, ["category_id"], popularity_order(), count
    )
    matched_series = top_series.join(
        landed["categories"].select("category_id"), "category_id"
    )
    return matched_series.select(
        "category_id", "series_id", "position", "title", "popularity"
    )
