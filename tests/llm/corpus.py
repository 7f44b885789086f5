"""Helpers for building small test corpora. All texts are synthetic."""

import os
import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS",
    " lead and trail \n",
    "no\xa0break\x85and\x1cother spaces stay",
    "ÉCOLE İstanbul Straße ǅ K",
    "😀 𝒳 é 日本語 \x00 ﻿ �",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_prose(seed: int, num_words: int) -> str:
    """Generate lines of synthetic words, a few of which occur frequently."""
    rng = random.Random(seed)
    syllables = [
        "ta",
        "ri",
        "mon",
        "el",
        "su",
        "ké",
        "no",
        "var",
        "is",
        "pe",
        "lo",
        "dan",
    ]
    return "".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3)))
        + rng.choices([" ", ", ", ".\n"], [20, 2, 1])[0]
        for _ in range(num_words)
    )


def table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    return spark.createDataFrame(table(rows, schema)).repartition(3)


def make_document_rows(
    texts: Iterable[str | None], sources: Sequence[str | None] = ("web",)
) -> list:
    """Build document rows with IDs starting at 0 and sources assigned round-robin."""
    return [
        (doc_id, text, "en", sources[doc_id % len(sources)], text and len(text) or 0)
        for doc_id, text in enumerate(texts)
    ]


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    sources: Sequence[str | None] = ("web",),
) -> DataFrame:
    return make_df(spark, make_document_rows(texts, sources), DOCUMENTS_SCHEMA)


def write_tables(data_dir: os.PathLike, **tables: pa.Table) -> str:
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, f"{data_dir}/{name}.parquet")
    return str(data_dir)


def write_documents(
    data_dir: os.PathLike,
    texts: Iterable[str | None],
    sources: Sequence[str | None] = ("web",),
) -> str:
    docs = table(make_document_rows(texts, sources), DOCUMENTS_SCHEMA)
    return write_tables(data_dir, documents=docs, labels=table([], LABELS_SCHEMA))


def with_extra_columns(rows: DataFrame, *names: str) -> DataFrame:
    """Add the given columns, plus one whose name needs escaping, all set to ``"extra"``."""
    return rows.select("*", *(lit("extra").alias(name) for name in (*names, "a.`b")))


def collect_sorted_by_id(rows: DataFrame) -> list[Row]:
    return sorted(rows.collect(), key=lambda row: row.doc_id)
