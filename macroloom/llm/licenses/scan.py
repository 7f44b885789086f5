"""Match license templates against full document texts."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    arrow_udf,
    coalesce,
    col,
    lit,
    sort_array,
    try_divide,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from macroloom.llm.columns import null_to_empty, expand_struct
from macroloom.llm.licenses.automaton import TokenAutomaton, split_words
from macroloom.llm.licenses.identifiers import (
    DECLARATION_KEYWORDS,
    find_declared_licenses,
)
from macroloom.llm.licenses.templates import TEMPLATES, Template

_MATCH_SCHEMA = (
    "struct<first_word: bigint, n_words: bigint, label: string, form: string>"
)


def license_matches(
    text: Column | str, templates: Sequence[Template] = TEMPLATES
) -> Column:
    """Return a struct of the text's ``n_words`` and its ``license_matches``, sorted by position.

    Each match has a 0-based ``first_word``, ``n_words``, and its template's ``label`` and ``form``.
    ``form`` is ``identifier`` for a license declared by its SPDX identifier. An automaton only
    runs on texts that contain all of its mandatory words.
    """
    automata = [
        (TokenAutomaton(markup), label, form) for label, form, markup in templates
    ]
    keywords = DECLARATION_KEYWORDS.union(
        *(automaton.mandatory for automaton, _, _ in automata)
    )
    schema = DataType.fromDDL(f"n_words bigint, license_matches array<{_MATCH_SCHEMA}>")

    def scan_text(data: bytes) -> tuple[int, list[tuple]]:
        words = split_words(data)
        found_keywords = keywords.intersection(words)
        matches = [
            (*span, label, form)
            for automaton, label, form in automata
            if automaton.mandatory <= found_keywords
            for span in automaton.find(words)
        ]
        if DECLARATION_KEYWORDS <= found_keywords:
            matches += [
                (*declared, "identifier") for declared in find_declared_licenses(data)
            ]
        return len(words), sorted(matches)

    @arrow_udf(schema)
    def match_templates(texts: pa.Array) -> pa.Array:
        return pa.array(
            [scan_text(value.as_py()) for value in texts], to_arrow_type(schema)
        )

    return match_templates(null_to_empty(text).cast("binary"))


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Add ``n_words``, ``license_matches``, sorted ``licenses`` and ``license_coverage`` columns.

    Coverage is the fraction of words in the longest match: near 1 for a license file, near 0 for
    a brief notice in a longer text. Null and empty texts have no words, no matches and coverage 0.
    Each row is scanned in full and independently, in linear time and without a shuffle, so
    duplicate rows produce duplicate results and empty input produces empty output. Other columns
    are preserved, unless an output column of the same name overwrites them.
    """
    matches = col("license_matches")
    coverage = try_divide(array_max(matches["n_words"]), col("n_words"))
    return expand_struct(docs, license_matches("text", templates)).withColumns(
        {
            "licenses": sort_array(array_distinct(matches["label"])),
            "license_coverage": coalesce(coverage, lit(0.0)),
        }
    )
