"""Group and deduplicate documents that are transitively connected by similar fingerprints."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct

from macroloom.llm.near_duplicates.bk_trees import find_near_duplicate_edges
from macroloom.llm.near_duplicates.components import connected_components
from macroloom.llm.near_duplicates.fingerprints import SHINGLE_WORDS, simhash
from macroloom.operators.joins import salted_join
from macroloom.options import parse_count
from macroloom.sources.scratch import materialize, materialize_with_metric

MAX_DISTANCE = 2


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the ``doc_id``, ``fingerprint`` and ``component_id`` of every document.

    Fingerprints are connected if they differ in at most ``max_distance`` bits, and the component
    id is the minimum integer id in the connected component. Texts are read once and never
    shuffled. Fingerprints are deduplicated before the search, so a group of exact duplicates can
    be of any size.

    Null and blank texts have fingerprint 0 and form one group. Rows with a null id are dropped,
    duplicate rows are preserved, and empty input returns no rows.
    """
    parse_count(max_distance, "max_distance", least=0)
    fingerprints_df = materialize(
        docs.where(col("doc_id").isNotNull()).select(
            col("doc_id").cast("bigint"),
            simhash("text", shingle_words).alias("fingerprint"),
        )
    )
    distinct_df, num_distinct = materialize_with_metric(
        fingerprints_df.groupBy("fingerprint").agg(F.min("doc_id").alias("node")),
        count("*"),
    )
    components_df = connected_components(
        find_near_duplicate_edges(distinct_df, num_distinct or 0, max_distance)
    )
    component_ids_df = distinct_df.join(components_df, "node", "left").select(
        "fingerprint", coalesce("component", "node").alias("component_id")
    )
    members_df = salted_join(
        fingerprints_df, component_ids_df, ["fingerprint"], "doc_id"
    )
    return members_df.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the minimum id in each group, preserving all columns.

    If several rows share that id, keep one whose text sorts first. See ``near_duplicate_groups``.
    """
    groups_df = near_duplicate_groups(docs, shingle_words, max_distance)
    canonical_ids_df = groups_df.where(col("doc_id") == col("component_id")).select(
        "doc_id"
    )
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("doc.text"))
    return (
        docs.select("doc_id", struct("*").alias("doc"))
        .join(canonical_ids_df, "doc_id", "semi")
        .withColumn("repeat_no", row_number)
        .where(col("repeat_no") == 1)
        .select("doc.*")
    )
