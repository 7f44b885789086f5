"""Train and calibrate the gradient-boosted tree (GBT) classifier that scores PII candidates."""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import lru_cache

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    desc,
    exists,
    explode,
    lead,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from macroloom.functions.core import bind_once, lookup
from macroloom.llm.columns import null_to_empty
from macroloom.llm.pii.candidates import (
    CERTAIN_KINDS,
    find_candidates,
    extract_features,
)
from macroloom.llm.pii.examples import (
    generate_synthetic_examples,
    generate_injected_examples,
)
from macroloom.options import OptionError, parse_count
from macroloom.sources.scratch import materialize, new_scratch_path

MAX_EXAMPLES = 100_000
_DEFAULT_EXAMPLES = 6000
_GBT_PARAMS = {
    "maxIter": 12,
    "maxDepth": 4,
    "stepSize": 0.5,
    "minWeightFractionPerNode": 0.002,
}

# A leaf value, or a split: (feature index, threshold, left subtree (<=), right subtree (>)).
Tree = float | tuple[int, float, "Tree", "Tree"]


@dataclass(frozen=True)
class Detector:
    """Boosted ``trees`` and, for each kind, the minimum score at which a span is classified as PII.

    The trees compile to a single expression, so candidates are scored within their document's row.
    """

    trees: tuple[Tree, ...]
    thresholds: Mapping[str, float]

    def score(self, features: Column) -> Column:
        """Return the sum of the trees' leaf values for a feature array."""

        def evaluate_trees(bound_features: Column) -> Column:
            return array(*(_evaluate_tree(tree, bound_features) for tree in self.trees))

        return aggregate(
            bind_once(features, evaluate_trees), lit(0.0), lambda acc, leaf: acc + leaf
        )

    def margin(self, candidate: Column) -> Column:
        """Return the candidate's score minus its kind's threshold, or null if there is none."""
        if not self.thresholds:
            return lit(None).cast("double")
        return self.score(extract_features(candidate)) - lookup(
            self.thresholds, candidate.kind
        )


def train_detector(
    examples: DataFrame, min_probability: float = 0.5, max_examples: int = MAX_EXAMPLES
) -> Detector:
    """Train a detector on rows of ``text`` and ground-truth ``spans`` (``kind, start, end``).

    At most ``max_examples`` rows are sampled by text hash. Two thirds of the texts are used to fit
    the trees. The rest are held out to set each kind's threshold to the score at which a candidate
    is a true positive with at least ``min_probability``. A kind that never reaches that probability,
    or has no held-out candidates, is never selected. Null texts and null spans are treated as empty.
    """
    if not 0 < min_probability < 1:
        raise OptionError(
            f"min_probability must lie between 0 and 1, not {min_probability!r}"
        )
    sample_df = (
        examples.select("text", "spans")
        .orderBy(xxhash64("text"), "text", "spans")
        .limit(parse_count(max_examples, "max_examples"))
    )
    labelled_df = materialize(_label_candidates(sample_df.repartition("text")))
    # Identical feature arrays form one weighted row. A fixed row order makes training deterministic.
    train_df = (
        labelled_df.where(~col("held_out"))
        .repartition(1)
        .sortWithinPartitions("numbers", "label")
        .withColumn("features", array_to_vector("numbers"))
    )
    if train_df.isEmpty():
        raise OptionError("the examples hold no candidates to learn from")
    model = GBTClassifier(weightCol="count", seed=0, **_GBT_PARAMS).fit(train_df)
    trees = _extract_trees(examples.sparkSession, model)
    holdout_df = labelled_df.where("held_out")
    scored_df = holdout_df.withColumn(
        "score", Detector(trees, {}).score(col("numbers"))
    )
    return Detector(trees, _calibrate_thresholds(scored_df, min_probability))


@lru_cache(maxsize=1)
def default_detector(spark: SparkSession) -> Detector:
    """Return a detector trained on the built-in synthetic examples, cached per session."""
    return train_detector(generate_synthetic_examples(spark, _DEFAULT_EXAMPLES))


def corpus_detector(
    docs: DataFrame, num_examples: int = _DEFAULT_EXAMPLES, seed: int = 0
) -> Detector:
    """Train and calibrate a detector on synthetic values injected into the documents' own text.

    ``num_examples`` caps the number of labelled passages regardless of corpus size. Null and empty
    texts contribute no passages, and an empty table falls back to the built-in sentence templates.
    """
    return train_detector(
        generate_injected_examples(docs, num_examples, seed), max_examples=num_examples
    )


def _label_candidates(examples: DataFrame) -> DataFrame:
    candidate = col("found")

    def matches_candidate(span: Column) -> Column:
        return (
            (span.kind == candidate.kind)
            & (span.start < candidate.end)
            & (candidate.start < span.end)
        )

    return (
        examples.withColumn("found", explode(find_candidates(null_to_empty("text"))))
        .where(~candidate.kind.isin(*CERTAIN_KINDS))
        .select(
            (pmod(F.hash("text"), lit(3)) == 0).alias("held_out"),
            candidate.kind.alias("kind"),
            extract_features(candidate).alias("numbers"),
            coalesce(exists("spans", matches_candidate), lit(False))
            .cast("double")
            .alias("label"),
        )
        .groupBy("held_out", "kind", "numbers", "label")
        .count()
    )


def _calibrate_thresholds(
    scored_df: DataFrame, min_probability: float
) -> dict[str, float]:
    """Return, per kind, the score at which an isotonic calibration crosses ``min_probability``.

    This is where the cumulative sum of ``label - min_probability``, in descending score order,
    peaks. The threshold is the midpoint between that score and the next lower one. If no lower
    score was observed, there is no evidence against lower scores, so the threshold is lowered to
    the score that the model's logistic loss maps to that probability.
    """
    score_window = Window.partitionBy("kind").orderBy(desc("score"))
    fallback = least(
        "score", lit(math.log(min_probability / (1 - min_probability)) / 2)
    )
    midpoint = coalesce((col("score") + lead("score").over(score_window)) / 2, fallback)
    thresholds_df = (
        scored_df.groupBy("kind", "score")
        .agg(F.sum(col("count") * (col("label") - min_probability)).alias("gain"))
        .select(
            "kind",
            F.sum("gain").over(score_window).alias("gain"),
            midpoint.alias("threshold"),
        )
        .where(col("gain") > 0)
        .groupBy("kind")
        .agg(F.max(struct("gain", "threshold"))["threshold"])
    )
    return dict(sorted(thresholds_df.collect()))


def _extract_trees(
    spark: SparkSession, model: GBTClassificationModel
) -> tuple[Tree, ...]:
    """Rebuild the model's trees, with weighted leaves, from the node table that MLlib saves."""
    path = new_scratch_path(spark)
    model.save(path)
    node_rows = (
        spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*").collect()
    )
    nodes = {(node.treeID, node.id): node for node in node_rows}

    def build_subtree(tree_id: int, node_id: int, weight: float) -> Tree:
        node = nodes[tree_id, node_id]
        if node.leftChild < 0:
            return weight * node.prediction
        children = (
            build_subtree(tree_id, child, weight)
            for child in (node.leftChild, node.rightChild)
        )
        return (
            node.split.featureIndex,
            node.split.leftCategoriesOrThreshold[0],
            *children,
        )

    return tuple(
        build_subtree(tree_id, 0, weight)
        for tree_id, weight in enumerate(model.treeWeights)
    )


def _evaluate_tree(tree: Tree, features: Column) -> Column:
    if isinstance(tree, float):
        return lit(tree)
    feature_index, threshold, left, right = tree
    return when(
        features[feature_index] <= threshold, _evaluate_tree(left, features)
    ).otherwise(_evaluate_tree(right, features))
