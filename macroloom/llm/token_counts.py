"""Exact token statistics from a histogram of encoded lengths.

The corpus is tokenized once and aggregated map-side to one row per length. Totals, quantiles and
the effect of context limits are then derived from suffix sums over the lengths, without rescanning
the texts.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, when

from macroloom.llm.tokenizer import Tokenizer
from macroloom.operators.ranking import with_running_totals
from macroloom.options import OptionError, parse_count


def length_histogram(
    docs: DataFrame, tokenizer: Tokenizer, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count the documents (``n_docs``) by ``group_cols`` and length (``n_tokens``).

    Null and empty texts have length 0, long texts are not truncated, duplicate rows are all
    counted, and null keys form their own group. An empty table gives no rows.
    """
    lengths_df = docs.select(*group_cols, tokenizer.count("text").alias("n_tokens"))
    return lengths_df.groupBy(*group_cols, "n_tokens").agg(count("*").alias("n_docs"))


def length_profile(histogram: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Add suffix sums and the statistics derived from them to a length histogram.

    ``docs_at_least`` and ``tokens_at_least`` cover the documents of this length or more;
    ``total_docs`` and ``total_tokens`` cover the whole group. ``quantile`` is the fraction of
    documents of this length or less. ``truncated_tokens`` is the number of tokens retained under a
    context limit of this length. Each one-token reduction of the limit, down to the next shorter
    length, drops another ``docs_at_least`` tokens.
    """
    length = col("n_tokens")
    n_docs = col("n_docs")
    weighted_df = histogram.select(
        *group_cols, length, n_docs, (length * n_docs).alias("tokens")
    )
    longer_docs = col("n_docs_before")
    total_docs = col("n_docs_total")
    longer_tokens = col("tokens_before")
    total_tokens = col("tokens_total")
    return with_running_totals(
        weighted_df, group_cols, [length.desc()], ["n_docs", "tokens"]
    ).select(
        *group_cols,
        length,
        n_docs,
        (longer_docs + n_docs).alias("docs_at_least"),
        (longer_tokens + col("tokens")).alias("tokens_at_least"),
        total_docs.alias("total_docs"),
        total_tokens.alias("total_tokens"),
        ((total_docs - longer_docs) / total_docs).alias("quantile"),
        (total_tokens - longer_tokens + length * longer_docs).alias("truncated_tokens"),
    )


def truncated_totals(
    profile: DataFrame, limits: Sequence[int], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count truncated documents (``docs_cut``) and tokens kept and lost per ``context_limit``."""
    validated_limits = sorted(
        {parse_count(limit, "a context limit", least=0) for limit in limits}
    )
    limit = col("context_limit")
    truncated_docs = col("docs_cut")
    is_truncated = col("n_tokens") > limit
    tokens_lost = col("tokens_of_cut") - limit * truncated_docs
    return (
        profile.withColumn(
            "context_limit", explode(lit(validated_limits).cast("array<bigint>"))
        )
        .groupBy(*group_cols, limit, "total_tokens")
        .agg(
            F.max(when(is_truncated, col("docs_at_least")).otherwise(0)).alias(
                "docs_cut"
            ),
            F.max(when(is_truncated, col("tokens_at_least")).otherwise(0)).alias(
                "tokens_of_cut"
            ),
        )
        .select(
            *group_cols,
            limit,
            truncated_docs,
            (col("total_tokens") - tokens_lost).alias("tokens_kept"),
            tokens_lost.alias("tokens_lost"),
        )
    )


def length_quantiles(
    profile: DataFrame, probabilities: Sequence[float], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return, per ``share``, the smallest ``n_tokens`` that covers that fraction of documents."""
    if not all(0 <= p <= 1 for p in probabilities):
        raise OptionError(
            f"shares must lie between 0 and 1, not {list(probabilities)!r}"
        )
    # Use decimals to avoid floating-point error: 0.07 of 100 documents must be exactly 7.
    decimal_probs = lit([Decimal(str(p)) for p in probabilities]).cast(
        "array<decimal(13, 12)>"
    )
    cumulative_docs = col("total_docs") - col("docs_at_least") + col("n_docs")
    return (
        profile.withColumn("share", explode(decimal_probs))
        .where(cumulative_docs >= col("share") * col("total_docs"))
        .groupBy(*group_cols, col("share").cast("double").alias("share"))
        .agg(F.min("n_tokens").alias("n_tokens"))
    )
