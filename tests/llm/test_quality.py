"""Test quality metrics against a Python reference, and the likelihood ratio on held-out labels."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from macroloom.llm import jobs
from macroloom.llm.quality import fit_log_ratios, score_quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    write_documents,
    generate_prose,
    with_extra_columns,
    split_words,
)


def reference_quality_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_quality_metrics_match_reference(spark, tmp_path):
    rng = random.Random(0)
    text_at_repetition_threshold = "a b c d e " * 2 + " ".join(map(str, range(40)))
    texts = [
        *EDGE_CASE_TEXTS,
        *("w " * count for count in (4, 5, 6, 10, 60_000)),
        text_at_repetition_threshold,
        text_at_repetition_threshold[:-3],
        "line\n\n\n \n \nline\nline\r\nline \n<#*$%&|>",
        generate_prose(0, 30_000) + generate_prose(0, 500),
        *(
            "".join(rng.choices(["a ", "b ", "#\n", "é "], k=size))
            for size in range(80)
        ),
    ]
    rows = collect_sorted_by_id(
        jobs.document_quality(spark, write_documents(tmp_path, texts))
    )
    assert [row[1:7] for row in rows] == [
        reference_quality_metrics(text) for text in texts
    ]
    # With no trusted documents, filtering depends only on the count-based rules.
    assert all(row.quality_score == 0 and row.kept != row.base_failed for row in rows)


def test_quality_score_equals_mean_log_ratio(spark):
    docs = documents(spark, ["good"] * 30 + ["junk"] * 10)
    model = fit_log_ratios(docs, docs.where("doc_id < 20"))
    assert model.agg(F.sum("raw_count"), F.sum("trusted_count")).first() == (80, 40)
    scored_rows = collect_sorted_by_id(
        score_quality(documents(spark, ["good", "junk", "new", "good junk"]), model)
    )
    good_log_ratio = math.log((20 + 10) / (15 + 10))
    junk_log_ratio = math.log((0 + 10) / (5 + 10))
    expected = [
        good_log_ratio,
        junk_log_ratio,
        0,
        (2 * good_log_ratio + junk_log_ratio) / 4,
    ]
    assert [row.quality_score for row in scored_rows] == pytest.approx(expected)


def test_max_trusted_does_not_limit_raw_counts(spark):
    docs = documents(spark, ["good"] * 30)
    trusted_df = spark.range(-100, 100).toDF("doc_id")
    model = fit_log_ratios(docs, trusted_df.union(trusted_df), max_trusted=4)
    assert model.agg(F.sum("raw_count"), F.sum("trusted_count")).first() == (60, 8)


def test_predicts_held_out_labels_without_python_udfs(spark, sample_dir):
    docs, labels = (
        jobs.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    model = fit_log_ratios(docs, labels.where("quality = 1 AND doc_id % 2 = 0"))
    scored_df = score_quality(docs, model)
    plan = scored_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "hashpartitioning" not in plan
    held_out = scored_df.join(labels.where("doc_id % 2 = 1"), "doc_id").collect()
    confusion_matrix = Counter((row.quality, row.kept) for row in held_out)
    assert confusion_matrix[1, False] <= 0.03 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]
    assert sum(not row.kept and not row.base_failed for row in held_out) > 5


def test_handles_null_ids_duplicate_rows_and_column_conflicts(spark):
    base_df = documents(spark, [generate_prose(0, 50), None]).withColumn(
        "doc_id", lit(None).cast("bigint")
    )
    docs = with_extra_columns(
        base_df.union(base_df), "KEPT", "n_words", "quality_score", "is_trusted"
    )
    scored_df = score_quality(docs, fit_log_ratios(docs, docs))
    actual = sorted(scored_df.select("n_words", "kept", "is_trusted").collect())
    assert actual == [(0, False, "extra")] * 2 + [(50, True, "extra")] * 2
