"""Tag counts for faceted browsing.

``series_count`` is the number of series with a tag. ``related_count`` is the number of those
series that also have all ``wanted_tags`` and none of the ``excluded_tags``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from macroloom.operators.ranking import number_rows
from macroloom.operators.search import find_text_hits
from macroloom.operators.tags import count_tag_facets
from macroloom.options import Terms, parse_terms
from macroloom.sources.tables import LandedTables


def category_tag_facets(
    spark: SparkSession,
    data_dir: str,
    *,
    wanted_tags: Terms = "monthly",
    excluded_tags: Terms = "retired",
) -> DataFrame:
    """Count tags on the series directly assigned to each category, ranked by series count."""
    landed = LandedTables(spark, data_dir)
    series_categories = landed["series_categories"].distinct()
    members = series_categories.join(landed["categories"], "category_id", "semi")
    facets = count_tag_facets(
        members,
        landed["series_tags"],
        parse_terms(wanted_tags),
        parse_terms(excluded_tags),
    ).drop("popularity")
    ranked = number_rows(facets, ["category_id"], [desc("series_count"), "tag_name"])
    return ranked.drop("group_size")


def release_tag_facets(
    spark: SparkSession,
    data_dir: str,
    *,
    wanted_tags: Terms = "monthly;nsa",
    excluded_tags: Terms = "",
) -> DataFrame:
    """Return series counts and maximum popularity per release, tag group and tag."""
    landed = LandedTables(spark, data_dir)
    members = landed["series_catalog"].join(landed["releases"], "release_id", "semi")
    return count_tag_facets(
        members.select("release_id", "series_id"),
        landed["series_tags"],
        parse_terms(wanted_tags),
        parse_terms(excluded_tags),
        facet=["group_id", "tag_name"],
    )


def search_tag_facets(
    spark: SparkSession,
    data_dir: str,
    *,
    text: str = "timber café freight",
    wanted_tags: Terms = "prices",
    excluded_tags: Terms = "retired",
) -> DataFrame:
    """Count tags across all series matching a text search."""
    landed = LandedTables(spark, data_dir)
    hits = find_text_hits(landed["series_catalog"], text).select("series_id")
    facets = count_tag_facets(
        hits,
        landed["series_tags"],
        parse_terms(wanted_tags),
        parse_terms(excluded_tags),
    )
    return facets.drop("popularity")
