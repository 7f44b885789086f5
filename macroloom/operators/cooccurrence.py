"""Exact top-N tag co-occurrence, measured by the number of shared series."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, desc, explode, lit, xxhash64

from macroloom.operators.joins import salted_join
from macroloom.operators.ranking import top_n_per_group
from macroloom.sources.scratch import materialize, materialize_with_metric

# A series with more tags than this is "wide" and is excluded from the all-pairs tag expansion.
WIDE_SERIES_TAGS = 128

_TAG_PAIR_KEY = ["tag_name", "related_tag"]


def find_top_related_tags(
    series_tags: DataFrame, top_n: int, wide_threshold: int = WIDE_SERIES_TAGS
) -> DataFrame:
    """Return the ``top_n`` tags by ``shared_series`` for each ``tag_name``, breaking ties by name.

    ``series_tags`` must contain distinct (series, tag) pairs. The tag pairs of a regular series
    are partially aggregated within one task before the shuffle. Wide series are counted through
    ``_expand_wide_series_pairs``, which avoids quadratic cost without dropping any series.
    """
    tag_counts = series_tags.groupBy("series_id").count()
    wide_series, wide_count = materialize_with_metric(
        tag_counts.where(col("count") > wide_threshold), count("*")
    )
    pair_counts = (
        series_tags.join(wide_series, "series_id", "anti")
        .groupBy("series_id")
        .agg(collect_list("tag_name").alias("tags"))
        .select("tags", explode("tags").alias("tag_name"))
        .select("tag_name", explode("tags").alias("related_tag"))
        .groupBy(_TAG_PAIR_KEY)
        .agg(count("*").alias("shared_series"))
    )
    if wide_count:
        pair_counts = materialize(pair_counts)
        wide_pairs = _expand_wide_series_pairs(
            materialize(series_tags.join(wide_series, "series_id", "semi")),
            pair_counts,
            top_n,
        )
        combined = pair_counts.unionByName(
            wide_pairs.withColumn("shared_series", lit(1))
        )
        pair_counts = combined.groupBy(_TAG_PAIR_KEY).agg(
            F.sum("shared_series").alias("shared_series")
        )
    non_self_pairs = pair_counts.where(col("tag_name") != col("related_tag"))
    return top_n_per_group(
        non_self_pairs, ["tag_name"], [desc("shared_series"), "related_tag"], top_n
    )


def _expand_wide_series_pairs(
    wide_series_tags: DataFrame, regular_pairs: DataFrame, top_n: int
) -> DataFrame:
    """Return one row per wide series and tag pair that could rank in the top N.

    Tags attached to exactly the same wide series get identical counts from them. Within such a
    group, any tag after the first ``top_n + 1`` by name is outranked by at least ``top_n`` others
    and can be pruned, unless it also shares a regular series and so appears in ``regular_pairs``.
    """
    hash_aggs = [
        F.sum(xxhash64(lit(seed), "series_id").cast("decimal(38,0)")).alias(
            f"hash_{seed}"
        )
        for seed in (1, 2)
    ]
    fingerprints = wide_series_tags.groupBy("tag_name").agg(*hash_aggs)
    candidates = top_n_per_group(
        fingerprints, ["hash_1", "hash_2"], ["tag_name"], top_n + 1
    )
    candidates = candidates.select(col("tag_name").alias("related_tag"))
    related_tags = wide_series_tags.withColumnRenamed("tag_name", "related_tag")
    candidate_pairs = salted_join(
        wide_series_tags,
        related_tags.join(candidates, "related_tag", "semi"),
        ["series_id"],
        spread_by="tag_name",
    )
    remaining_pairs = (
        regular_pairs.join(candidates, "related_tag", "anti")
        .join(wide_series_tags, "tag_name")
        .join(related_tags, ["series_id", "related_tag"], "semi")
    )
    return candidate_pairs.select(_TAG_PAIR_KEY).unionByName(
        remaining_pairs.select(_TAG_PAIR_KEY)
    )
