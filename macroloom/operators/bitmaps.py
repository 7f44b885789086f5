"""Integer sets stored as bitmaps, built and combined with native Spark functions.

The integer range is split into blocks of ``BLOCK_SIZE``. A set has one row per non-empty block,
with a ``bitmap`` of 64-bit words and its cardinality in ``size``. Rows therefore stay small for
sets of any size, and sets are combined by joining on the block.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    bit_count,
    bit_or,
    bitwise_not,
    col,
    collect_list,
    explode,
    expr,
    getbit,
    lit,
    map_from_entries,
    nvl,
    posexplode,
    sequence,
    struct,
    transform,
    zip_with,
)

from macroloom.functions.core import bind_once

WORDS_PER_BLOCK = 128
BLOCK_SIZE = 64 * WORDS_PER_BLOCK

# Spark generates one method per aggregate, and the JVM only JIT-compiles short methods.
_WORDS_PER_SUM = 16


def pack_into_words(members: DataFrame, key: Sequence[str]) -> DataFrame:
    """Pack the members' ``number`` values into a ``bits`` mask per key, ``block`` and ``word``."""
    block = expr(f"number DIV {BLOCK_SIZE}").alias("block")
    word = expr(f"CAST(number % {BLOCK_SIZE} DIV 64 AS INT)").alias("word")
    bits = bit_or(expr("shiftleft(1L, CAST(number % 64 AS INT))")).alias("bits")
    return members.groupBy(*key, block, word).agg(bits)


def collect_block_words(value: Column | str, default: Column) -> Column:
    """Aggregate a block's values into an array indexed by ``word``, using ``default`` for gaps."""
    word_map = map_from_entries(collect_list(struct("word", value)))
    word_indices = sequence(lit(0), lit(WORDS_PER_BLOCK - 1))
    return bind_once(
        word_map, lambda m: transform(word_indices, lambda i: nvl(m[i], default))
    )


def to_bitmaps(members: DataFrame, key: Sequence[str]) -> DataFrame:
    """Build the ``block``, ``bitmap`` and ``size`` rows of each key's set, ignoring duplicates."""
    return (
        pack_into_words(members, key)
        .groupBy(*key, "block")
        .agg(
            collect_block_words("bits", lit(0)).alias("bitmap"),
            F.sum(bit_count("bits")).alias("size"),
        )
    )


def explode_bitmaps(bitmaps: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per set member, with ``extra_cols`` and the member's ``number``."""
    return (
        bitmaps.select(*extra_cols, "block", posexplode("bitmap").alias("word", "bits"))
        .where(col("bits") != 0)
        .withColumn("bit", explode(sequence(lit(0), lit(63))))
        .where(getbit("bits", "bit") == 1)
        .selectExpr(*extra_cols, f"block * {BLOCK_SIZE} + word * 64 + bit AS number")
    )


def intersection(bitmaps: Column) -> Column:
    """Return the intersection of an array of bitmaps. An empty array yields the full block."""
    return _reduce_bitmaps(bitmaps, -1, lambda left, right: left.bitwiseAND(right))


def union(bitmaps: Column) -> Column:
    """Return the union of an array of bitmaps."""
    return _reduce_bitmaps(bitmaps, 0, lambda left, right: left.bitwiseOR(right))


def complement(bitmap: Column) -> Column:
    """Return the complement of a bitmap within its block."""
    return transform(bitmap, bitwise_not)


def size_of(bitmap: Column | str) -> Column:
    """Return the cardinality (number of set bits) of a bitmap."""
    return aggregate(bitmap, lit(0), lambda acc, bits: acc + bit_count(bits))


def sum_intersection_sizes(left: str, right: str) -> Column:
    """Return an aggregate that sums the intersection cardinality of two bitmap columns.

    The expression is unrolled per word because Spark would interpret a lambda instead of using
    codegen.
    """
    terms = [f"bit_count({left}[{i}] & {right}[{i}])" for i in range(WORDS_PER_BLOCK)]
    chunks = (
        terms[i : i + _WORDS_PER_SUM] for i in range(0, WORDS_PER_BLOCK, _WORDS_PER_SUM)
    )
    return expr(" + ".join(f"sum({' + '.join(chunk)})" for chunk in chunks))


def _reduce_bitmaps(
    bitmaps: Column, identity: int, combine: Callable[[Column, Column], Column]
) -> Column:
    initial = array_repeat(lit(identity).cast("bigint"), WORDS_PER_BLOCK)
    return aggregate(
        bitmaps, initial, lambda acc, bitmap: zip_with(acc, bitmap, combine)
    )
