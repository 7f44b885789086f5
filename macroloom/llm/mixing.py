"""Mix corpus sources according to target weights, in blocks of a fixed number of words.

1. Concatenate each source's documents in id order and split them into blocks.
2. Convert the weights into a target word count and a block quota for each source.
3. For each output shard, sample per-source block counts from a multinomial distribution.
4. Map each source's n-th draw to a block through a permutation that changes every epoch.
5. Join the sampled blocks to their text by block index.

Sorting and sampling operate on counts only. Text is shuffled by document and by block, never by
source, so the algorithm tolerates heavily skewed sources and any number of sources.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    greatest,
    inline,
    least,
    lit,
    min_by,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from macroloom.functions.core import bind_once, integer_divide
from macroloom.llm.columns import SPACE, WORD, find_all, word_count
from macroloom.llm.permutation import permute
from macroloom.operators.ranking import with_running_totals
from macroloom.options import OptionError, parse_count
from macroloom.sources.scratch import (
    materialize,
    materialize_with_metric,
    materialize_and_check_broadcast,
)

BLOCK_WORDS = 2048
BLOCKS_PER_SHARD = 4096
# Maximum number of shards per independent sampling run. Each run meets its quotas exactly.
SHARDS_PER_RUN = 16

_CHUNK_COLUMNS = ("shard", "slot", "offset", "epoch", "first_word", "n_words")
_DRAW_COLUMNS = ("shard", "shard_size", "first_slot", "first_draw", "count")


@dataclass(frozen=True)
class Mix:
    """The result of sampling a source mix.

    - ``sizes``: ``source``, ``doc_id`` and ``size`` (in words) for each document.
    - ``targets``: ``source``, ``source_size`` and ``target`` (in words) for each source.
    - ``pieces``: one row per document chunk in a sampled block. Contains the document's columns
      with the chunk as ``text``; the block's ``shard``, ``slot`` and ``epoch``; and the chunk's
      ``offset`` in the block, ``first_word`` in the document and ``n_words``.
    - ``runs``: each sampled ``doc`` with its full ``text``, its ``size`` and the contiguous spans
      (``stretches``) that ``documents`` extracts from it.
    """

    sizes: DataFrame
    targets: DataFrame
    pieces: DataFrame
    runs: DataFrame

    def blocks(self, separator: str = "\n") -> DataFrame:
        """Return the training sequences: ``shard, slot, source, epoch, n_words, doc_ids, text``."""
        sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "text")))
        return self.pieces.groupBy("shard", "slot", "source", "epoch").agg(
            F.sum("n_words").alias("n_words"),
            sorted_chunks["doc_id"].alias("doc_ids"),
            array_join(sorted_chunks["text"], separator).alias("text"),
        )

    def documents(self) -> DataFrame:
        """Return the original document columns, one row per contiguous span sampled in an epoch.

        A text is unchanged if all of its blocks were sampled, and non-adjacent words are never
        concatenated. The ``drawn`` struct holds the chunk columns of the span's first chunk, with
        ``n_words`` covering the whole span. It uniquely identifies a row and sorts in mix order.
        """
        text, spans = col("text"), col("stretches")

        def is_partial(span: Column) -> Column:
            return span.n_words < col("size")

        def extract_spans(words: Column) -> Column:
            def with_text(span: Column) -> Column:
                sliced_text = _slice_words(words, span.first_word, span.n_words)
                span_text = when(is_partial(span), sliced_text).otherwise(text)
                return struct(span_text.alias("text"), span.alias("drawn"))

            return transform(spans, with_text)

        words_to_slice = when(
            exists(spans, is_partial), _split_keeping_whitespace(text)
        )
        doc = col("doc").dropFields("drawn").alias("doc")
        exploded = self.runs.select(
            doc, inline(bind_once(words_to_slice, extract_spans))
        )
        return exploded.select("doc.*", "text", "drawn")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 1,
    block_words: int = BLOCK_WORDS,
    blocks_per_shard: int = BLOCKS_PER_SHARD,
    seed: int = 0,
) -> Mix:
    """Sample ``share`` times the corpus word count, split across ``source`` groups by ``weight``.

    Each target is capped at ``max_epochs`` times the source's size, and the excess is
    redistributed. Each source meets its target to the nearest word, and no word is repeated until
    its whole source has been sampled. Only a source's last block in an epoch can be partial. The
    result is deterministic for the same rows and seed, regardless of row order or partitioning.

    A null source or id is treated as a regular value. Sources without a positive weight are not
    sampled, and multiple weights for a source are summed. Null and blank texts have size 0 and are
    never sampled; a long text spans multiple blocks. Rows are deduplicated by source and id,
    keeping the text with the most words. Empty input produces an empty mix. Other columns are
    preserved, unless an output column of the same name overwrites them.
    """
    if not 0 <= share < math.inf:
        raise OptionError(f"share must be a number from 0, not {share!r}")
    parse_count(max_epochs, "max_epochs")
    parse_count(block_words, "block_words")
    parse_count(blocks_per_shard, "blocks_per_shard")
    parse_count(seed, "seed", least=0)
    sizes = materialize(
        docs.groupBy("source", "doc_id").agg(
            F.max(word_count("text")).alias("size"), F.count("*").alias("rows")
        )
    )
    targets = _compute_source_targets(sizes, weights, share, max_epochs)
    # Spark estimates the draws to be as small as the per-source table they are derived from, so
    # measure their actual size before choosing a join strategy.
    draws, can_broadcast = materialize_and_check_broadcast(
        _sample_blocks(targets, block_words, blocks_per_shard, seed)
    )
    draws = draws.hint("broadcast" if can_broadcast else "merge")
    layout = with_running_totals(
        sizes.where("size > 0"), ["source"], ["doc_id"], ["size"]
    ).select(_key(), _source_join_key(), "size", "size_before", "rows")
    packed = _pack_blocks(_join_texts(layout, docs.drop(*_CHUNK_COLUMNS)), block_words)
    sampled_words = _sampled_word_count()
    trimmed = _slice_words(
        _split_keeping_whitespace(col("text")), lit(0), sampled_words
    )
    text = when(sampled_words < col("n_words"), trimmed).otherwise(col("text"))
    chunks = (
        packed.join(draws, ["origin", "block"])
        .where(sampled_words > 0)
        .withColumns({"text": text, "n_words": sampled_words})
        .select("doc.*", "text", *_CHUNK_COLUMNS)
    )
    spans = _join_texts(_merge_adjacent_chunks(layout, draws, block_words), docs)
    return Mix(
        sizes.drop("rows"),
        targets,
        chunks,
        spans.select("doc", "text", "size", "stretches"),
    )


def _key() -> Column:
    return struct("source", "doc_id").alias("key")


def _sampled_word_count() -> Column:
    """Return the number of words sampled from a chunk; a source's last draw may end mid-block."""
    return least("n_words", col("block_words") - col("offset"))


def _source_join_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return struct("source").alias("origin")


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Allocate words to sources in proportion to weight, up to each source's cap (water-filling).

    Sources reach their caps in order of cap / weight. For each source, treating all earlier ones
    as capped gives a candidate level (words per unit of weight) for the rest. No candidate exceeds
    the true level and one equals it, so the maximum is used.
    """
    weight, cap = col("weight"), col("cap")
    summed = weights.groupBy(_source_join_key()).agg(
        F.sum(weight).cast("double").alias("weight")
    )
    sources, corpus_size = materialize_with_metric(
        sizes.groupBy(_source_join_key())
        .agg(F.sum("size").alias("source_size"))
        .join(summed.where(weight > 0), "origin", "left")
        .select("origin.source", "source_size", weight)
        .withColumn("cap", col("source_size") * max_epochs),
        F.sum("source_size"),
    )
    running_totals = with_running_totals(
        sources.where(weight > 0), [], [cap / weight, "source"], ["cap", "weight"]
    )
    uncapped_weight = greatest(col("weight_total") - col("weight_before"), weight)
    candidate_levels = (
        share * (corpus_size or 0) - col("cap_before")
    ) / uncapped_weight
    level = running_totals.agg(F.max(candidate_levels)).first()[0] or 0.0
    target = least(cap.cast("double"), level * coalesce(weight, lit(0.0)))
    return sources.select("source", "source_size", target.alias("target"))


def _sample_blocks(
    targets: DataFrame, block_words: int, blocks_per_shard: int, seed: int
) -> DataFrame:
    """Return the ``origin``, ``epoch``, ``block`` and word count per ``shard`` and ``slot``."""
    size, words = col("source_size"), col("words")

    def count_blocks(n_words: Column) -> Column:
        return integer_divide(n_words + block_words - 1, block_words)

    per_epoch = count_blocks(size)
    quotas = (
        targets.select("source", size, F.round("target").cast("bigint").alias("words"))
        .where(words > 0)
        .withColumn(
            "quota",
            integer_divide(words, size) * per_epoch + count_blocks(words % size),
        )
    )
    draw_offset = col("nth")
    epoch = col("epoch")
    pos = col("place")
    draw_index = col("first_draw") + draw_offset
    slot_seed = xxhash64(lit(seed), "shard")
    block_seed = xxhash64(lit(seed), "source", epoch)
    # A source's partial last block is not permuted, so a draw's word count follows from its index.
    full_blocks = integer_divide(size, block_words)
    block = when(pos < full_blocks, permute(pos, full_blocks, block_seed)).otherwise(
        pos
    )
    remaining_words = least(size, words - epoch * size) - pos * block_words
    return (
        _allocate_shard_counts(quotas, blocks_per_shard, seed)
        .withColumn("nth", explode(sequence(lit(0), col("count") - 1)))
        .withColumns(
            {
                "epoch": integer_divide(draw_index, per_epoch),
                "place": draw_index % per_epoch,
            }
        )
        .select(
            "shard",
            permute(
                col("first_slot") + draw_offset, col("shard_size"), slot_seed
            ).alias("slot"),
            _source_join_key(),
            epoch,
            block.alias("block"),
            least(remaining_words, lit(block_words)).alias("block_words"),
        )
    )


def _allocate_shard_counts(
    quotas: DataFrame, blocks_per_shard: int, seed: int
) -> DataFrame:
    """Compute the count and index range of each source's draws in each shard.

    Draws from all sources are assigned to runs round-robin. This balances the runs in size and
    mixture, and ensures that a run has no more rows than slots.
    """
    cumulative_quotas, n_blocks = materialize_with_metric(
        with_running_totals(quotas, [], ["source"], ["quota"]), F.sum("quota")
    )
    n_runs = max(1, math.ceil((n_blocks or 0) / (blocks_per_shard * SHARDS_PER_RUN)))
    shards_per_run = math.ceil((n_blocks or 0) / (n_runs * blocks_per_shard))
    quota, run_offset = col("quota"), col("deal")
    base_quota = integer_divide(quota, n_runs)
    remainder = quota % n_runs
    run_offsets = explode(sequence(lit(0), least(quota, lit(n_runs)) - 1))
    run_quotas = cumulative_quotas.withColumn("deal", run_offsets).select(
        "source",
        "source_size",
        "words",
        "quota_before",
        ((col("quota_before") + run_offset) % n_runs).alias("run"),
        (run_offset * base_quota + least(run_offset, remainder)).alias("run_start"),
        (base_quota + (run_offset < remainder).cast("int")).alias("run_quota"),
    )
    schema = StructType(
        [*run_quotas.schema, *(StructField(n, LongType()) for n in _DRAW_COLUMNS)]
    )

    def sample_run(run: pa.Table) -> pa.Table:
        return _sample_shard_run(run.sort_by("quota_before"), shards_per_run, seed)

    # A run's few rows expand into many draws, so AQE must not coalesce these partitions.
    n_partitions = min(
        n_runs, int(quotas.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return (
        run_quotas.repartition(n_partitions, "run")
        .groupBy("run")
        .applyInArrow(sample_run, schema)
    )


def _sample_shard_run(sources: pa.Table, n_shards: int, seed: int) -> pa.Table:
    """Fill a run's shards by multinomial sampling from each source's remaining quota.

    Draws that exceed a source's remaining quota are resampled, so each shard's mixture is random
    but each source's total is exact.
    """
    run = sources["run"][0].as_py()
    quotas = sources["run_quota"].to_numpy()
    rng = np.random.default_rng([seed, run])
    shard_sizes = np.diff(np.arange(n_shards + 1) * quotas.sum() // n_shards)
    counts = np.zeros((n_shards, len(quotas)), np.int64)
    remaining = quotas.copy()
    for shard_counts, shard_size in zip(counts, shard_sizes, strict=True):
        while open_slots := shard_size - shard_counts.sum():
            sampled = np.minimum(
                rng.multinomial(open_slots, remaining / remaining.sum()), remaining
            )
            shard_counts += sampled
            remaining -= sampled
    shard_idx, source_idx = np.nonzero(counts)
    first_slots = counts.cumsum(axis=1) - counts
    first_draws = sources["run_start"].to_numpy() + counts.cumsum(axis=0) - counts
    columns = (
        run * n_shards + shard_idx,
        shard_sizes[shard_idx],
        *(
            matrix[shard_idx, source_idx]
            for matrix in (first_slots, first_draws, counts)
        ),
    )
    rows = sources.take(source_idx)
    return pa.table([*rows.columns, *columns], [*rows.column_names, *_DRAW_COLUMNS])


def _join_texts(metadata: DataFrame, docs: DataFrame) -> DataFrame:
    """Join ``text`` and the other columns (as ``doc``) by ``key``, keeping the row with most words."""
    text = col("text")
    dedup_order = when(col("rows") > 1, struct(-word_count(text), text))
    return (
        docs.select(_key(), text, struct("*").dropFields("text").alias("doc"))
        .join(metadata, "key")
        .withColumn(
            "repeat_no",
            row_number().over(Window.partitionBy("key").orderBy(dedup_order)),
        )
        .where(col("repeat_no") == 1)
    )


def _split_at_block_boundaries(block_words: int) -> Column:
    """Return the chunks produced by splitting a document at its source's block boundaries."""
    size, start = col("size"), col("size_before")

    def build_chunk(block: Column) -> Column:
        chunk_start = greatest(start, block * block_words)
        return struct(
            block.alias("block"),
            (chunk_start % block_words).alias("offset"),
            (chunk_start - start).alias("first_word"),
            (least(start + size, (block + 1) * block_words) - chunk_start).alias(
                "n_words"
            ),
        )

    blocks = sequence(
        integer_divide(start, block_words),
        integer_divide(start + size - 1, block_words),
    )
    return transform(blocks, build_chunk)


def _pack_blocks(docs_with_offsets: DataFrame, block_words: int) -> DataFrame:
    """Explode documents into one row per chunk, with the chunk's text."""
    text = col("text")

    def build_chunks(words: Column) -> Column:
        def with_text(chunk: Column) -> Column:
            sliced_text = _slice_words(words, chunk.first_word, chunk.n_words)
            return chunk.withField("text", coalesce(sliced_text, text))

        return transform(_split_at_block_boundaries(block_words), with_text)

    # Skip word splitting for texts that lie within a single block.
    crosses_boundary = col("size_before") % block_words + col("size") > block_words
    words_to_slice = when(crosses_boundary, _split_keeping_whitespace(text))
    return docs_with_offsets.select(
        "doc", "origin", inline(bind_once(words_to_slice, build_chunks))
    )


def _merge_adjacent_chunks(
    layout: DataFrame, draws: DataFrame, block_words: int
) -> DataFrame:
    """Collect each document's sampled chunks as ``stretches``, merging adjacent ones per epoch."""
    doc_columns = ["key", "size", "rows"]
    running_total = F.sum("n_words").over(
        Window.partitionBy("key", "epoch").orderBy("first_word")
    )
    first_chunk = min_by(struct(*_CHUNK_COLUMNS), "first_word")
    return (
        layout.select(
            *doc_columns, "origin", inline(_split_at_block_boundaries(block_words))
        )
        .join(draws, ["origin", "block"])
        .withColumn("n_words", _sampled_word_count())
        .where(col("n_words") > 0)
        # Gaps and islands: adjacent chunks have the same number of unsampled words before them.
        .withColumn("undrawn", col("first_word") + col("n_words") - running_total)
        .groupBy(*doc_columns, "epoch", "undrawn")
        .agg(first_chunk.withField("n_words", F.sum("n_words")).alias("stretch"))
        .groupBy(doc_columns)
        .agg(collect_list("stretch").alias("stretches"))
    )


def _split_keeping_whitespace(text: Column) -> Column:
    """Split text into words, keeping whitespace so that concatenating them restores the text."""
    return find_all(text, rf"\G[{SPACE}]*+{WORD}[{SPACE}]*+")


def _slice_words(words: Column, start: Column, count: Column) -> Column:
    return array_join(F.slice(words, (start + 1).cast("int"), count.cast("int")), "")
