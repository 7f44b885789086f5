"""Join strategies for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    unix_date,
    xxhash64,
)

from macroloom.functions.core import first_match
from macroloom.sources.scratch import materialize_and_check_broadcast

# Target rows per salt. A key with more rows than this is considered hot.
ROWS_PER_SALT = 1000
# Target rows per salt when each row fans out to a whole page or history.
FAN_OUT_ROWS = 32
# Cap on the broadcast list of hot keys (two numbers per key). Keys beyond the cap are joined
# unsalted, which is safe because this many other keys have at least as many rows.
MAX_HOT_KEYS = 10_000
# Salts are hashed to partitions, so several per partition are needed for an even distribution.
_SALTS_PER_PARTITION = 4

# Dates are binned into aligned blocks of 2**4, 2**8 and 2**12 days, plus one catch-all block.
_BLOCK_BITS = (4, 8, 12)
# Row positions are binned into aligned blocks of 2**6.
_POSITION_BITS = 6


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "inner",
    per_salt: int | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Run an inner or left fan-out join, salting the hot keys in ``rows``.

    Rows with a hot key are salted by the hash of the ``spread_by`` column, and the matching rows
    in ``other`` are replicated for each salt; other keys join as usual. Adaptive query execution
    only considers input bytes, so it would neither split such a key nor keep small inputs in many
    tasks. The number of ``partitions`` is therefore fixed, and defaults to the session setting.
    """
    partitions = partitions or int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    key_hash = xxhash64(*(col(name).cast(rows.schema[name].dataType) for name in on))
    per_salt = per_salt or ROWS_PER_SALT
    required_salts = least(
        ceil(col("count") / per_salt), lit(_SALTS_PER_PARTITION * partitions)
    )
    hot_keys = (
        rows.groupBy(key_hash.alias("_key"))
        .count()
        .where(col("count") > per_salt)
        .orderBy(desc("count"), "_key")
        .limit(MAX_HOT_KEYS)
        .select("_key", required_salts.alias("_salts"))
    )

    def salt_and_repartition(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_count = df.withColumn("_key", key_hash).join(
            broadcast(hot_keys), "_key", "left"
        )
        with_salt = with_salt_count.select(*df.columns, salt.alias("_salt"))
        return with_salt.repartition(partitions, *on, "_salt")

    salt_count = coalesce("_salts", lit(1))
    salted_df = salt_and_repartition(rows, pmod(xxhash64(spread_by), salt_count))
    replicated_df = salt_and_repartition(
        other, explode(sequence(lit(0), salt_count - 1))
    )
    return (
        salted_df.hint("merge").join(replicated_df, [*on, "_salt"], how).drop("_salt")
    )


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "inner",
    per_salt: int | None = None,
) -> DataFrame:
    """Join a lookup table by broadcast if its measured size allows, otherwise by salted join."""
    materialized, can_broadcast = materialize_and_check_broadcast(lookup_df)
    if can_broadcast:
        return rows.join(broadcast(materialized), list(on), how)
    return salted_join(rows, materialized, on, spread_by, how, per_salt)


def join_ranges(
    ranges: DataFrame, numbered_rows: DataFrame, on: Sequence[str], spread_by: str
) -> DataFrame:
    """Join each range to rows with the same key and a ``position`` between ``low`` and ``high``.

    The join key includes a block of positions, so a range is only compared with nearby rows and a
    long range is distributed over many tasks. Blocks that many ranges overlap are salted.
    """
    low_block, high_block, row_block = (
        shiftright(name, _POSITION_BITS) for name in ("low", "high", "position")
    )
    probes = ranges.where("low <= high").withColumn(
        "_block", explode(sequence(low_block, high_block))
    )
    binned_rows = numbered_rows.withColumn("_block", row_block)
    join_keys = [*on, "_block"]
    joined = salted_join(
        probes, binned_rows, join_keys, spread_by, per_salt=FAN_OUT_ROWS
    )
    return joined.where("position BETWEEN low AND high").drop("_block")


def join_periods_to_days(
    periods: DataFrame,
    days: DataFrame,
    on: Sequence[str],
    day: str,
    spread_by: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Range join each real-time period to the dates with the same key that fall within it.

    Each period is binned into the smallest aligned block of days that fully contains it, and each
    date probes one block of every size. This makes the range condition part of the join key: a
    series with many vintages is distributed over many tasks, and its short periods are not compared
    with all of its dates. However, all of its open-ended periods still share one block. If each
    date fans out to a full history from that block, set ``spread_by`` to the column to salt by,
    and optionally ``partitions`` to the number of tasks.
    """
    start = col("realtime_start")
    end = col("realtime_end")
    catch_all_block = lit(-1).cast("bigint")
    smallest_block = first_match(
        (_block(start, bits) == _block(end, bits), _block(start, bits))
        for bits in _BLOCK_BITS
    )
    binned_periods = periods.withColumn(
        "_block", coalesce(smallest_block, catch_all_block)
    )
    blocks = array(*(_block(col(day), bits) for bits in _BLOCK_BITS), catch_all_block)
    probes = days.withColumn("_block", explode(blocks))
    join_keys = [*on, "_block"]
    if spread_by is None:
        joined = binned_periods.join(probes, join_keys)
    else:
        joined = salted_join(
            probes,
            binned_periods,
            join_keys,
            spread_by,
            "inner",
            FAN_OUT_ROWS,
            partitions,
        )
    return joined.where(col(day).between(start, end)).drop("_block")


def _block(day: Column, bits: int) -> Column:
    """Return the ID of the ``2**bits``-day block containing ``day``, unique across block sizes."""
    return shiftright(unix_date(day), bits).cast("bigint") * 16 + bits
