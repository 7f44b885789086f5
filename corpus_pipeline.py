"""Corpus pipeline from raw documents to token IDs: filter, deduplicate, redact, mix and encode.

    spark-submit corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER

Each stage is materialized as Parquet and read back by the next, so losing an executor only reruns
tasks of the current stage, and intermediate outputs can be inspected.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct

from macroloom import build_session
from macroloom.functions.core import named
from macroloom.llm import jobs, near_duplicates, pii
from macroloom.llm.columns import null_to_empty
from macroloom.llm.tokenizer import Tokenizer
from macroloom.sources.output import Output


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules.

    Null and empty texts are dropped, and long texts are scored in full. Duplicate rows get the
    same result. All columns are preserved regardless of name or nulls. Empty input yields empty
    output.
    """
    passed_df = jobs.score_quality_with_labels(_pack_columns(docs), sf_dir).where(
        "kept"
    )
    return _unpack_columns(passed_df, docs, recount=False)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest ID in each group.

    Null and empty texts count as duplicates of each other, and long texts are fingerprinted in
    full. Rows with a null ID are dropped. All columns are preserved regardless of name. Empty
    input yields empty output.
    """
    return near_duplicates.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags in texts of any length, using a corpus-fitted detector.

    All rows are kept, including duplicates. Null texts and texts without PII are unchanged, as are
    all other columns except ``n_chars``, regardless of name. Empty input yields empty output.
    """
    return _unpack_columns(
        pii.redact_personal_data(_pack_columns(docs), pii.corpus_detector(docs)), docs
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights and sort the rows in sampling order.

    A document appears under its original ID once per contiguous span sampled in an epoch, so long
    documents may be split. Null and empty texts are never sampled, a null source or ID is treated
    as a regular value, and duplicate rows count once. All columns are preserved regardless of
    name. Empty input yields empty output.
    """
    return _unpack_columns(
        jobs.build_standard_mix(_pack_columns(docs)).documents().orderBy("drawn"), docs
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with ``token_ids`` and flag whether they decode back to the text.

    Null and empty texts produce no tokens, and long texts are not truncated. All rows are kept,
    including duplicates, and empty input yields empty output. Other columns are preserved, except
    that existing ``token_ids``, ``n_tokens`` and ``round_trips`` columns are overwritten.
    """
    round_trip = col("token_ids")
    output_columns = {
        "token_ids": round_trip.token_ids,
        "n_tokens": size(round_trip.token_ids).cast("bigint"),
        "round_trips": round_trip.decoded == null_to_empty("text"),
    }
    encoded_df = docs.withColumn("token_ids", Tokenizer(spark).round_trip("text"))
    return encoded_df.withColumns(output_columns).drop("text")


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("pii_redaction", redact),
    ("source_mixing", mix),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each to a table named after the stage.

    If ``output_dir`` is omitted, tables are written to a new directory in ``spark.checkpoint.dir``.
    """
    output = Output(spark, output_dir)
    docs = jobs.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = output.table(name).replace(stage(spark, docs, sf_dir)).read()
    return docs


def _pack_columns(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and pack passthrough columns into a struct to avoid collisions."""
    passthrough = struct("*").dropFields("text").alias("others")
    return docs.select("doc_id", "source", "text", passthrough)


def _unpack_columns(
    packed_df: DataFrame, docs: DataFrame, recount: bool = True
) -> DataFrame:
    """Restore the columns of ``docs``, optionally recomputing ``n_chars`` from the new text."""
    unpacked_df = packed_df.select("others.*", "text")
    if recount:
        unpacked_df = unpacked_df.withColumn("n_chars", length("text").cast("bigint"))
    return unpacked_df.select(*map(named, docs.columns))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "input", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="folder for the stages' tables")
    arguments = parser.parse_args()
    run(build_session(), arguments.input, arguments.output)
