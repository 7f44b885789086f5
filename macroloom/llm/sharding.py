"""Deterministic global shuffle of a corpus into shards of equal row counts.

Rows are numbered in ``doc_id`` order, and a Feistel permutation maps each row number to a position.
Positions are assigned to shards round-robin. A row's shard and slot therefore depend only on the
row number, the row count and the seed, not on how the input is partitioned.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count, lit, row_number, struct, when

from macroloom.functions.core import integer_divide
from macroloom.llm.permutation import permute, unpermute
from macroloom.operators.ranking import with_running_totals
from macroloom.options import parse_count


def assign_shards(docs: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` within that shard, both contiguous from 0.

    Shard row counts differ by at most one. Null, empty, long and duplicate texts get no special
    treatment. Rows with a null id are numbered first, and each row with a duplicate id gets its
    own slot. An empty table gives no rows. Only the ids are sorted to number the rows; the
    documents are shuffled once, to join them to their row numbers.
    """
    parse_count(num_shards, "shards")
    keyed_df = docs.drop("shard", "slot").select(
        struct("doc_id").alias("key"), struct("*").alias("doc")
    )
    id_counts_df = docs.groupBy("doc_id").agg(count("*").alias("rows"))
    offsets_df = with_running_totals(id_counts_df, [], ["doc_id"], ["rows"]).withColumn(
        "key", struct("doc_id")
    )
    tiebreak_window = Window.partitionBy("key").orderBy(
        when(col("rows") > 1, col("doc.text"))
    )
    row_no = col("rows_before") + row_number().over(tiebreak_window) - 1
    position = col("position")
    return (
        keyed_df.join(offsets_df, "key")
        .withColumn("row_no", row_no)
        .withColumn("position", permute(col("row_no"), col("rows_total"), lit(seed)))
        .select(
            "doc.*",
            (position % num_shards).cast("int").alias("shard"),
            integer_divide(position, num_shards).alias("slot"),
        )
    )


def row_number_at(
    shard: Column, slot: Column, num_rows: int, num_shards: int, seed: int = 0
) -> Column:
    """Return the zero-based row number, in id order, at a shard and slot. No table is read."""
    return unpermute(slot * num_shards + shard, lit(num_rows), lit(seed))


def write_shards(sharded_df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet directory partitioned by shard, and read it back.

    A large shard is split across multiple tasks. Reading a shard's files in name order yields its
    rows in slot order.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path, compression="zstd")
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(path)
