"""Test the Feistel permutation and the shard assignments derived from it."""

import math
import statistics
import zlib
from collections import defaultdict

import pyarrow.parquet as pq
import xxhash
from pyspark.sql.functions import col, desc, explode, expr, lit

from macroloom.llm import jobs
from macroloom.llm.permutation import permute, unpermute
from macroloom.llm.sharding import assign_shards, row_number_at
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    make_df,
    write_documents,
    generate_prose,
    with_extra_columns,
)


def round_trip_permutation(indexes_df):
    size, key = col("size"), lit(7)
    permuted_df = indexes_df.withColumn("position", permute(col("id"), size, key))
    return permuted_df.withColumn(
        "back", unpermute(col("position"), size, key)
    ).collect()


def reference_position(index: int, size: int, seed: int) -> int:
    radix = math.isqrt(size - 1) + 1
    while True:
        high, low = divmod(index, radix)
        for round_no in range(1, 9):
            # Spark hashes multiple columns by using each digest as the seed for the next column.
            digest = 42
            for value, width in ((seed, 4), (round_no, 4), (low, 8)):
                digest = xxhash.xxh64_intdigest(value.to_bytes(width, "little"), digest)
            signed_digest = digest - 2**64 if digest >= 2**63 else digest
            high, low = low, (high + signed_digest) % radix
        index = high * radix + low
        if index < size:
            return index


def test_shards_and_slots_match_reference_feistel_network(spark):
    ids = sorted((n * 7919) % 1009 - 500 for n in range(290))
    docs = make_df(
        spark, [(doc_id, "same") for doc_id in ids], "doc_id bigint, text string"
    )
    assigned = collect_sorted_by_id(assign_shards(docs, 8, seed=5))
    assert [(row.doc_id, row.slot, row.shard) for row in assigned] == [
        (doc_id, *divmod(reference_position(n, len(ids), 5), 8))
        for n, doc_id in enumerate(ids)
    ]


def test_permutation_is_invertible_across_sizes(spark):
    sizes_df = spark.range(1, 131).toDF("size")
    rows = round_trip_permutation(
        sizes_df.withColumn("id", explode(expr("sequence(0, size - 1)")))
    )
    positions_by_size = defaultdict(list)
    for row in rows:
        positions_by_size[row.size].append(row.position)
        assert row.back == row.id
    assert all(
        sorted(positions) == list(range(size))
        for size, positions in positions_by_size.items()
    )
    assert abs(statistics.correlation(range(130), positions_by_size[130])) < 0.25


def test_permutation_scales_to_a_trillion_rows(spark):
    rows = round_trip_permutation(spark.range(1000).withColumn("size", lit(10**12 + 1)))
    assert all(row.back == row.id and 0 <= row.position <= 10**12 for row in rows)
    assert 0.45 < statistics.mean(row.position for row in rows) / 10**12 < 0.55


def test_shard_assignment_is_balanced_deterministic_and_invertible(
    spark, as_on_a_cluster
):
    docs = documents(spark, ["same"] * 103).withColumn(
        "doc_id", expr("doc_id * doc_id - 50")
    )
    assigned_df = assign_shards(docs, 8, seed=3)
    row_no = row_number_at(col("shard"), col("slot"), 103, 8, seed=3)
    rows = collect_sorted_by_id(
        assigned_df.select("doc_id", "shard", "slot", row_no.alias("row_no"))
    )
    assert [row.row_no for row in rows] == list(range(103))
    assignments = [(row.shard, row.slot) for row in rows]
    assert sorted(assignments) == [
        (s, slot) for s in range(8) for slot in range(13 if s < 7 else 12)
    ]

    def collect_assignments(df, seed):
        return [
            (row.shard, row.slot)
            for row in collect_sorted_by_id(assign_shards(df, 8, seed))
        ]

    assert (
        collect_assignments(docs.repartition(5).sortWithinPartitions(desc("doc_id")), 3)
        == assignments
    )
    assert collect_assignments(docs, 4) != assignments


def test_duplicate_and_null_ids_get_distinct_slots(spark):
    rows = [(1, "a"), (1, "a"), (1, "b"), (None, None), (None, "c"), (2, "")]
    docs = make_df(spark, rows, "doc_id bigint, text string")
    extra_columns = ("key", "doc", "rows", "position")
    assigned = assign_shards(
        with_extra_columns(docs, "Shard", "slot", *extra_columns), 4
    ).collect()
    assert sorted((row[:2] for row in assigned), key=str) == sorted(rows, key=str)
    assert sorted(row.slot * 4 + row.shard for row in assigned) == list(range(6))
    assert {row[name] for row in assigned for name in extra_columns} == {"extra"}


def test_written_shards_contain_full_texts_in_slot_order(
    spark, tmp_path, as_on_a_cluster
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(0, 50_000),
        *(generate_prose(seed, 5) for seed in range(40)),
    ]
    data_dir = write_documents(tmp_path, texts)
    report = collect_sorted_by_id(
        jobs.shard_documents(spark, data_dir, str(tmp_path / "out"), shards=2)
    )
    encoded = [(text or "").encode() for text in texts]
    assert [row[1:3] for row in report] == [
        (len(data) + 1, zlib.crc32(data)) for data in encoded
    ]
    assert {(row.law, row.grown_shard) for row in report} == {("rows", None)}
    files = sorted(tmp_path.glob("out/shards/*/shard=1/*.parquet"))
    assert len(files) > 1
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert slots == list(range(25))
