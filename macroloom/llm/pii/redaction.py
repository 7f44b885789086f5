"""Detect and redact PII spans in documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    format_string,
    get,
    greatest,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
)

from macroloom.functions.core import bind_once
from macroloom.llm.columns import null_to_empty, prefix_scan, expand_struct
from macroloom.llm.pii.candidates import CERTAIN_KINDS, find_candidates, is_certain
from macroloom.llm.pii.detector import Detector


def find_personal_data(docs: DataFrame, detector: Detector) -> DataFrame:
    """Add ``pii_spans`` (``kind``, ``start``, ``end`` and ``margin``), sorted by offset.

    Offsets are in code points, and the end is exclusive. Every span of ``CERTAIN_KINDS`` that
    passes validation is included, with a null margin. A span selected by the detector is included
    unless it is nested in another; among spans with equal offsets, the highest margin is kept.

    Null and empty texts have no spans. Each row is searched in full, independently and without a
    shuffle, so duplicate rows give duplicate results and an empty table gives no rows.
    """

    def score_candidate(candidate: Column) -> Column:
        is_rule_based = candidate.kind.isin(*CERTAIN_KINDS)
        margin = when(~is_rule_based, detector.margin(candidate))
        # The field order is the sort key that determines span precedence.
        return struct(
            candidate.start.alias("start"),
            (-candidate.end).alias("minus_end"),
            (-margin).alias("doubt"),
            candidate.kind.alias("kind"),
            is_certain(candidate).alias("is_certain"),
        )

    scored = transform(find_candidates(null_to_empty("text")), score_candidate)
    selected = F.filter(scored, lambda span: coalesce(span.is_certain, span.doubt <= 0))
    spans = transform(
        sort_array(selected),
        lambda span: struct(
            span.kind.alias("kind"),
            span.start.alias("start"),
            (-span.minus_end).alias("end"),
            (-span.doubt).alias("margin"),
        ),
    )
    return expand_struct(
        docs, struct(bind_once(spans, _drop_nested_spans).alias("pii_spans"))
    )


def redact_personal_data(docs: DataFrame, detector: Detector) -> DataFrame:
    """Replace every span from ``find_personal_data`` in ``text`` with a tag such as ``[EMAIL]``.

    Overlapping spans are removed together, and a nested span gets no tag of its own. Texts without
    spans, including nulls, are unchanged. The offsets in ``pii_spans`` refer to the original text.
    """
    text, spans = col("text"), col("pii_spans")

    def replace_spans(characters: Column, max_ends: Column) -> Column:
        def slice_gap(index: Column, end: Column) -> Column:
            start = _max_end_before(max_ends, index)
            gap_chars = F.slice(characters, start + 1, greatest(end - start, lit(0)))
            return array_join(gap_chars, "")

        def render_segment(span: Column, index: Column) -> Column:
            tag = format_string("[%s]", upper(span.kind))
            is_outermost = span.end > _max_end_before(max_ends, index)
            return when(is_outermost, concat(slice_gap(index, span.start), tag))

        trailing_text = slice_gap(size(spans), size(characters))
        return concat(array_join(transform(spans, render_segment), ""), trailing_text)

    # Split into characters: unlike a UTF-8 substring, an array slice costs the same at any offset.
    redacted = bind_once(
        split(text, ""),
        lambda characters: bind_once(
            _reach(spans), lambda max_ends: replace_spans(characters, max_ends)
        ),
    )
    annotated_df = find_personal_data(docs, detector)
    return annotated_df.withColumn(
        "text", when(size(spans) > 0, redacted).otherwise(text)
    )


def _reach(spans: Column) -> Column:
    """Return the running maximum of the spans' end offsets."""
    return prefix_scan(spans["end"], greatest)


def _max_end_before(max_ends: Column, index: Column) -> Column:
    return coalesce(get(max_ends, index - 1), lit(0))


def _drop_nested_spans(spans: Column) -> Column:
    def keep_outermost(max_ends: Column) -> Column:
        return F.filter(
            spans,
            lambda span, index: span.margin.isNull()
            | (span.end > _max_end_before(max_ends, index)),
        )

    return bind_once(_reach(spans), keep_outermost)
