"""Test the pipeline end to end and every job on empty tables. Texts and addresses are synthetic."""

import pytest

import corpus_pipeline
from macroloom import Table
from macroloom.llm import jobs
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    LABELS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_df,
    write_tables,
    generate_prose,
    table,
    with_extra_columns,
    split_words,
)

CONFLICTING_COLUMNS = [
    "kept",
    "n_words",
    "fingerprint",
    "pii_spans",
    "shard",
    "epoch",
    "others",
    "a.b",
]


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"),
        documents=table([], DOCUMENTS_SCHEMA),
        labels=table([], LABELS_SCHEMA),
        embeddings=table([], "vec_id bigint, embedding array<float>"),
    )


@pytest.mark.parametrize(
    "job", [*(getattr(jobs, n) for n in jobs.__all__), corpus_pipeline.run]
)
def test_jobs_return_no_rows_for_empty_tables(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


def test_pipeline_applies_every_stage(spark, tmp_path, library):
    clean_texts = {doc_id: generate_prose(doc_id, 150) for doc_id in range(60)} | {
        60: generate_prose(60, 12_000)
    }
    pii_texts = {61: generate_prose(61, 150) + "jo@mail.example.org"}
    duplicate_texts = {70: clean_texts[0], 71: clean_texts[60] + "ta ri"}
    low_quality_texts = {
        80 + n: generate_prose(80 + n, 150).replace(" ", "$$$ ") for n in range(8)
    }
    edge_cases = dict(enumerate(EDGE_CASE_TEXTS, 90))
    rows = [
        (
            doc_id,
            text,
            None,
            ("web", "books", None)[doc_id % 3],
            text and len(text) or None,
        )
        for doc_id, text in (
            clean_texts | pii_texts | duplicate_texts | low_quality_texts | edge_cases
        ).items()
    ]
    docs = table(
        [*rows, rows[1], (None, generate_prose(99, 50), None, None, None)],
        DOCUMENTS_SCHEMA,
    )
    for name in CONFLICTING_COLUMNS:
        docs = docs.append_column(name, [["extra"] * len(docs)])
    labels = table(
        [(doc_id, 1, None) for doc_id in range(40)] + [(80, 0, 0)], LABELS_SCHEMA
    )
    data_dir = write_tables(tmp_path, documents=docs, labels=labels)

    encoded = corpus_pipeline.run(spark, data_dir, f"{tmp_path}/out").collect()
    stage_dfs = [
        Table(spark, f"{tmp_path}/out/{name}").read()
        for name, _ in corpus_pipeline.STAGES
    ]
    assert all(df.columns == docs.column_names for df in stage_dfs[:-1])
    filtered, deduplicated, redacted, mixed = (df.collect() for df in stage_dfs[:-1])

    assert {row.doc_id for row in filtered} == {
        *clean_texts,
        *pii_texts,
        *duplicate_texts,
        None,
    }
    assert sorted(row.doc_id for row in deduplicated) == [*clean_texts, *pii_texts]
    expected_texts = clean_texts | {61: generate_prose(61, 150) + "[EMAIL]"}
    assert {row.doc_id: row.text for row in redacted} == expected_texts
    corpus_words = sum(len(split_words(text)) for text in expected_texts.values())
    assert sum(len(split_words(row.text)) for row in mixed) == pytest.approx(
        1.5 * corpus_words, abs=2
    )
    assert sorted(row.text for row in mixed if row.source == "books") == sorted(
        [text for doc_id, text in expected_texts.items() if doc_id % 3 == 1] * 2
    )
    assert all(row.n_chars == len(row.text) for row in redacted + mixed)
    assert sorted((row.doc_id, row.token_ids) for row in encoded) == sorted(
        (row.doc_id, library.encode(row.text).ids) for row in mixed
    )
    assert all(
        row.round_trips and row.n_tokens == len(row.token_ids) for row in encoded
    )
    assert {row[name] for row in encoded for name in CONFLICTING_COLUMNS} == {"extra"}


def test_downstream_stages_handle_unfiltered_edge_case_rows(spark, empty_dir):
    rows = [
        (1, None, None, None, None),
        (2, "", None, None, 0),
        *[(3, "hi", None, None, 2)] * 2,
    ]
    docs = with_extra_columns(
        make_df(spark, rows, DOCUMENTS_SCHEMA), "drawn", "n_tokens", "token_ids"
    )
    deduplicated, redacted, mixed, encoded = (
        collect_sorted_by_id(stage(spark, docs, empty_dir))
        for _, stage in corpus_pipeline.STAGES[1:]
    )
    input_rows = collect_sorted_by_id(docs)
    assert (deduplicated, redacted, mixed) == (
        [input_rows[0], input_rows[2]],
        input_rows,
        input_rows[2:],
    )
    assert [(row.n_tokens, len(row.token_ids)) for row in encoded] == [(0, 0)] * 2 + [
        (1, 1)
    ] * 2
